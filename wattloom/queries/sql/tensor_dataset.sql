WITH target_days AS (
    SELECT data_block_id, tile_row, tile_col, list(frames ORDER BY hour) AS x1 FROM target_day_windows GROUP BY ALL
), mornings AS (
    SELECT data_block_id, tile_row, tile_col, list(frames ORDER BY hour) AS x2, list(observed ORDER BY hour) AS x3
    FROM morning_windows
    GROUP BY ALL
)
SELECT data_block_id, tile_row, tile_col, date, x1, x2, x3, y, w
FROM weather_labels
JOIN target_days USING (data_block_id, tile_row, tile_col)
JOIN mornings USING (data_block_id, tile_row, tile_col)
JOIN grid_weights USING (tile_row, tile_col)
