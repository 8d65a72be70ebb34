SELECT b.data_block_id, county, is_business, product_type, s.data_block_id AS source_block,
       eic_count, installed_capacity
FROM (SELECT DISTINCT data_block_id FROM first_snapshots) b
JOIN first_snapshots s ON s.data_block_id <= b.data_block_id
QUALIFY s.data_block_id = max(s.data_block_id) OVER (PARTITION BY b.data_block_id, county, is_business, product_type)
