-- The client row delivered first for each kept block and segment.
SELECT data_block_id, county, is_business, product_type,
       first(if(isfinite(eic_count), eic_count, NULL) ORDER BY line_no) AS eic_count,
       first(if(isfinite(installed_capacity), installed_capacity, NULL) ORDER BY line_no) AS installed_capacity
FROM client_snapshots
WHERE data_block_id NOT IN (0, 1, 638, 639)
GROUP BY ALL
