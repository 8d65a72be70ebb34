WITH placed AS (
    SELECT * FROM observed_values JOIN station_grid USING (latitude, longitude)
    WHERE regexp_matches(measure, 'temperature|pressure|radiation|cloudcover')
), offered AS (
    SELECT data_block_id, datetime, measure, observed AS beside,
           lat_index + unnest([-1, 1, 0, 0]) AS lat_index, lon_index + unnest([0, 0, -1, 1]) AS lon_index
    FROM placed
), differences AS (
    SELECT latitude, longitude, measure, observed - avg(beside) AS difference
    FROM placed JOIN offered USING (data_block_id, datetime, measure, lat_index, lon_index)
    GROUP BY data_block_id, datetime, latitude, longitude, measure, observed
)
SELECT latitude, longitude, measure, count(*) AS n_hours, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_abs_difference
FROM differences
GROUP BY ALL
