WITH required AS (
    SELECT data_block_id, point.latitude, point.longitude,
           unnest(generate_series(observed_from, observed_to, INTERVAL 1 HOUR)) AS datetime
    FROM (SELECT *, unnest((SELECT list(g) FROM station_grid g)) AS point FROM block_anchors)
)
SELECT * FROM required LEFT JOIN first_observations USING (data_block_id, latitude, longitude, datetime)
