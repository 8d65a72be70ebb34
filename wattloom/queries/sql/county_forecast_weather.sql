WITH means AS (
    SELECT data_block_id, county, datetime, avg(COLUMNS(w.* EXCLUDE (data_block_id, latitude, longitude, datetime)))
    FROM clean_forecast_weather w
    JOIN station_grid USING (latitude, longitude)
    GROUP BY ALL
), horizons AS (
    SELECT data_block_id, unnest(generate_series(forecast_from, forecast_to, INTERVAL 1 HOUR)) AS datetime
    FROM block_anchors
), aligned AS (
    SELECT *
    FROM (SELECT DISTINCT data_block_id, county FROM kept_readings)
    JOIN horizons USING (data_block_id)
    LEFT JOIN means USING (data_block_id, county, datetime)
)
SELECT data_block_id, county, datetime,
       last_value(COLUMNS(* EXCLUDE (data_block_id, county, datetime)) IGNORE NULLS)
           OVER (PARTITION BY data_block_id, datetime, if(county = 12, 6, county) ORDER BY county = 12)
FROM aligned
