WITH means AS (
    SELECT data_block_id, county, hour(datetime)::INTEGER AS hour,
           avg(COLUMNS(w.* EXCLUDE (data_block_id, latitude, longitude, datetime)))
    FROM clean_observed_weather w
    JOIN station_grid USING (latitude, longitude)
    GROUP BY ALL
), aligned AS (
    SELECT *
    FROM (SELECT DISTINCT data_block_id, county FROM kept_readings)
    JOIN (SELECT DISTINCT data_block_id, hour FROM kept_readings) USING (data_block_id)
    LEFT JOIN means USING (data_block_id, county, hour)
)
SELECT data_block_id, county, hour,
       last_value(COLUMNS(* EXCLUDE (data_block_id, county, hour)) IGNORE NULLS)
           OVER (PARTITION BY data_block_id, hour, if(county = 12, 6, county) ORDER BY county = 12)
FROM aligned
