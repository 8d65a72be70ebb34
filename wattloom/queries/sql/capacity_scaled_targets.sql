SELECT row_id, if(is_consumption = 0, installed_capacity, is_consumption) AS factor,
       target / nullif(factor, 0) AS scaled_target, scaled_target * factor AS restored_target
FROM kept_readings
JOIN aligned_clients USING (data_block_id, county, is_business, product_type)
