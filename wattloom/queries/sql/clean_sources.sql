WITH measures AS (
    SELECT data_block_id, 'meter_readings' AS source, [target] AS cells FROM kept_readings
    UNION ALL
    SELECT data_block_id, 'revealed_targets', [any_value(rev_target)] FROM lagged_targets
    GROUP BY data_block_id, county, is_business, product_type, is_consumption, hour(datetime)
    UNION ALL
    SELECT data_block_id, 'client_snapshots', [eic_count, installed_capacity] FROM aligned_clients
    UNION ALL
    SELECT data_block_id, 'electricity_prices', [euros_per_mwh] FROM hourly_power_prices
    UNION ALL
    SELECT data_block_id, 'gas_prices', [lowest_price_per_mwh, highest_price_per_mwh] FROM gas_prices
    UNION ALL
    SELECT data_block_id, 'observed_weather', [*COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime))]
    FROM clean_observed_weather
    UNION ALL
    SELECT data_block_id, 'forecast_weather', [*COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime))]
    FROM clean_forecast_weather
), expected AS (
    SELECT data_block_id, unnest(['meter_readings', 'revealed_targets', 'client_snapshots', 'electricity_prices',
                                  'gas_prices', 'observed_weather', 'forecast_weather']) AS source
    FROM block_anchors
)
SELECT data_block_id, source, count(cells) AS n_rows,
       coalesce(sum(len(cells) - len([cell FOR cell IN cells IF isfinite(cell)])), 0)::BIGINT AS n_missing
FROM expected LEFT JOIN measures USING (data_block_id, source)
GROUP BY data_block_id, source
