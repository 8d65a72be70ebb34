WITH candidates AS (
    SELECT * FROM block_anchors QUALIFY row_number() OVER (ORDER BY data_block_id DESC) > 2
), earliest AS (
    SELECT * EXCLUDE (data_block_id) FROM observed_frames
    QUALIFY data_block_id = min(data_block_id) OVER (PARTITION BY datetime)
)
SELECT data_block_id, tile_row, tile_col, first_time AS date, list(frame ORDER BY datetime) AS y
FROM candidates JOIN earliest ON datetime::DATE = anchor::DATE
GROUP BY ALL
HAVING count(*) = 24
