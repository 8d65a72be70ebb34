WITH revealed AS (
    SELECT * REPLACE (data_block_id + 2 AS data_block_id)
    FROM finite_readings
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY data_block_id, county, is_business, product_type, is_consumption, hour
    )
)
SELECT r.row_id, data_block_id, county, is_business, product_type, is_consumption, r.datetime, r.target,
       revealed.target AS rev_target
FROM kept_readings r
LEFT JOIN revealed USING (data_block_id, county, is_business, product_type, is_consumption, hour)
