-- The unified observation delivered first for each block, point and time.
SELECT * EXCLUDE (line_no) FROM unify_observed_weather
QUALIFY line_no = min(line_no) OVER (PARTITION BY data_block_id, latitude, longitude, datetime)
