-- Every segment's first and last kept block, and its size in the last.
SELECT county, is_business, product_type, min(data_block_id) AS first_block, max(data_block_id) AS last_block,
       last(eic_count ORDER BY data_block_id) AS eic_count,
       last(installed_capacity ORDER BY data_block_id) AS installed_capacity
FROM first_snapshots
GROUP BY ALL
