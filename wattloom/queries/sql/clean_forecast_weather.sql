WITH required AS (
    SELECT data_block_id, point.latitude, point.longitude,
           unnest(generate_series(forecast_from, forecast_to, INTERVAL 1 HOUR)) AS datetime
    FROM (SELECT *, unnest((SELECT list(g) FROM station_grid g)) AS point FROM block_anchors)
), aligned AS (
    SELECT * EXCLUDE (line_no, hours_ahead)
    FROM required LEFT JOIN first_forecasts USING (data_block_id, latitude, longitude, datetime)
)
SELECT data_block_id, latitude, longitude, datetime, list_avg([
           last_value(COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime)) IGNORE NULLS)
               OVER (series ORDER BY datetime),
           last_value(COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime)) IGNORE NULLS)
               OVER (series ORDER BY datetime DESC)
       ])
FROM aligned
WINDOW series AS (PARTITION BY data_block_id, latitude, longitude)
