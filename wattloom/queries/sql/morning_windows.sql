SELECT * EXCLUDE (elapsed_hours, frame), frame AS observed
FROM forecast_windows
JOIN observed_frames USING (data_block_id, tile_row, tile_col, datetime)
WHERE elapsed_hours BETWEEN 2 AND 7
