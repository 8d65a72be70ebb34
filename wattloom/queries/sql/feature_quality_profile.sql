SELECT column_name, count(*) AS n_rows, count(*) - count(*) FILTER (isfinite(cell)) AS n_missing,
       min(cell) FILTER (isfinite(cell)) AS min_value, max(cell) FILTER (isfinite(cell)) AS max_value
FROM feature_table UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, data_block_id, datetime)))
)
GROUP BY column_name
