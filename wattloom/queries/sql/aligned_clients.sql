SELECT data_block_id, county, is_business, product_type,
       coalesce(s.eic_count, 6) AS eic_count, coalesce(s.installed_capacity, 168) AS installed_capacity,
       s.eic_count IS NULL OR s.installed_capacity IS NULL AS defaulted
FROM (SELECT DISTINCT data_block_id, county, is_business, product_type FROM kept_readings)
LEFT JOIN first_snapshots s USING (data_block_id, county, is_business, product_type)
