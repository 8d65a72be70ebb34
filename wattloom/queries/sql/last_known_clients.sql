SELECT n.data_block_id, n.county, n.is_business, n.product_type,
       coalesce(arg_max(s.eic_count, s.data_block_id), 6) AS eic_count,
       max(s.data_block_id) FILTER (s.eic_count IS NOT NULL) AS eic_block,
       coalesce(arg_max(s.installed_capacity, s.data_block_id), 168) AS installed_capacity,
       max(s.data_block_id) FILTER (s.installed_capacity IS NOT NULL) AS capacity_block
FROM aligned_clients n
LEFT JOIN first_snapshots s
    ON s.county = n.county AND s.is_business = n.is_business AND s.product_type = n.product_type
    AND s.data_block_id <= n.data_block_id
GROUP BY ALL
