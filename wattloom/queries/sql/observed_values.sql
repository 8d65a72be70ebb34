-- Every known clean observation as a row of its own.
UNPIVOT clean_observed_weather
ON COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime)) INTO NAME measure VALUE observed
