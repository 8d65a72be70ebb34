WITH first_rows AS (
    SELECT * FROM client_snapshots
    QUALIFY row_number() OVER (PARTITION BY county, is_business, product_type ORDER BY data_block_id, line_no) = 1
)
SELECT count(*) AS n_new_segments,
       median(eic_count) FILTER (isfinite(eic_count)) AS median_eic_count,
       median(installed_capacity) FILTER (isfinite(installed_capacity)) AS median_installed_capacity
FROM first_rows
WHERE data_block_id > (SELECT min(data_block_id) FROM client_snapshots)
