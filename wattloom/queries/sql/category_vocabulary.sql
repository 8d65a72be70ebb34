WITH categories AS (
    UNPIVOT (SELECT weekday, product_type, month, c.hour FROM kept_readings JOIN calendar_features c USING (row_id))
    ON COLUMNS(*) INTO NAME feature VALUE level
)
SELECT feature, level, feature || '_' || level AS indicator,
       (row_number() OVER (ORDER BY feature || '_' || level) - 1)::INTEGER AS position, count(*) AS n_rows
FROM categories
GROUP BY feature, level
