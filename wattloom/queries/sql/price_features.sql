WITH gas AS (
    SELECT data_block_id, first(if(isfinite(COLUMNS('price')), COLUMNS('price'), NULL) ORDER BY line_no)
    FROM gas_prices
    GROUP BY data_block_id
)
SELECT row_id, COLUMNS('per_mwh')
FROM kept_readings
JOIN hourly_power_prices USING (data_block_id, hour)
LEFT JOIN gas USING (data_block_id)
