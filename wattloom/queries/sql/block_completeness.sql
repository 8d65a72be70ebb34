WITH arrivals AS (
    SELECT data_block_id, 'n_readings' AS counter FROM meter_readings
    UNION ALL SELECT data_block_id + 2, 'n_revealed' FROM meter_readings
    UNION ALL SELECT data_block_id, 'n_clients' FROM client_snapshots
    UNION ALL SELECT data_block_id, 'n_observed' FROM observed_weather
    UNION ALL SELECT data_block_id, 'n_forecast' FROM forecast_weather
    UNION ALL SELECT data_block_id, 'n_electricity' FROM electricity_prices
    UNION ALL SELECT data_block_id, 'n_gas' FROM gas_prices
)
SELECT *, least(*COLUMNS('^n_')) > 0 AS is_complete
FROM (
    PIVOT arrivals ON counter IN (n_readings, n_revealed, n_clients, n_observed, n_forecast, n_electricity, n_gas)
    USING count(*) GROUP BY data_block_id
)
