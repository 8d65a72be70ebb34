-- Every block's profile of the feature table whose indicators are learned from all blocks at once.
WITH blocks AS (
    SELECT data_block_id, date_trunc('month', anchor) = date_trunc('month', max(anchor) OVER ()) AS in_latest_month
    FROM block_anchors
), measures AS (
    SELECT data_block_id, column_name, false AS is_new, count(*) AS n_rows,
           count(*) - count(*) FILTER (isfinite(cell)) AS n_missing,
           avg(cell::DOUBLE) FILTER (isfinite(cell)) AS mean_value
    FROM feature_table UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, data_block_id, datetime)))
    )
    WHERE NOT regexp_full_match(column_name, '(weekday|product_type|month|hour)_[0-9]+')
    GROUP BY data_block_id, column_name
), categories AS (
    UNPIVOT (
        SELECT data_block_id, weekday, product_type, month, c.hour
        FROM kept_readings JOIN calendar_features c USING (row_id)
    )
    ON COLUMNS(* EXCLUDE (data_block_id)) INTO NAME feature VALUE own_level
), indicators AS (
    SELECT data_block_id, indicator, count(*) AS n_rows, avg((own_level = level)::INTEGER) AS share
    FROM categories JOIN category_vocabulary USING (feature)
    GROUP BY ALL
), profiles AS (
    SELECT * FROM measures
    UNION ALL
    SELECT data_block_id, indicator, bool_and(in_latest_month OR share = 0) OVER (PARTITION BY indicator),
           n_rows, 0, share
    FROM indicators JOIN blocks USING (data_block_id)
)
SELECT *, (dense_rank() OVER (ORDER BY column_name) - 1)::INTEGER AS position FROM profiles
