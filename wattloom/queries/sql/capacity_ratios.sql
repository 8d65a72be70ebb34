SELECT row_id, eic_count, installed_capacity, rev_target,
       eic_count / nullif(installed_capacity, 0) AS eic_per_cap,
       rev_target / nullif(installed_capacity, 0) AS rev_tar_per_cap
FROM lagged_targets
JOIN aligned_clients USING (data_block_id, county, is_business, product_type)
