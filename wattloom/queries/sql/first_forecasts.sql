-- The unified forecast delivered first for each block, point and time.
SELECT data_block_id, latitude, longitude, datetime, * EXCLUDE (data_block_id, latitude, longitude, datetime)
FROM unify_forecast_weather
QUALIFY line_no = min(line_no) OVER (PARTITION BY data_block_id, latitude, longitude, datetime)
