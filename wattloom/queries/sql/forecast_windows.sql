-- The frames from two hours before to two hours after every forecast hour.
SELECT data_block_id, tile_row, tile_col, hour(datetime)::INTEGER AS hour, datetime, elapsed_hours,
       list(frame) OVER (
           PARTITION BY data_block_id, tile_row, tile_col ORDER BY datetime ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
       ) AS frames
FROM forecast_frames
