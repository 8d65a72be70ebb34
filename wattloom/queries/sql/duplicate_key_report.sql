WITH keyed AS (
    SELECT 'meter_readings' AS source, data_block_id,
           [county, is_business, product_type, is_consumption, hour(datetime)] AS key, [target] AS cells
    FROM meter_readings
    UNION ALL
    SELECT 'client_snapshots', data_block_id, [county, is_business, product_type], [eic_count, installed_capacity]
    FROM client_snapshots
    UNION ALL
    SELECT 'electricity_prices', data_block_id, [hour(forecast_date)], [euros_per_mwh] FROM electricity_prices
    UNION ALL
    SELECT 'gas_prices', data_block_id, [], [lowest_price_per_mwh, highest_price_per_mwh] FROM gas_prices
    UNION ALL
    SELECT 'observed_weather', data_block_id,
           [round_even(latitude * 10, 0)::BIGINT, round_even(longitude * 10, 0)::BIGINT, epoch_us(datetime)],
           [*COLUMNS(* EXCLUDE (line_no, data_block_id, latitude, longitude, datetime))]
    FROM observed_weather
    UNION ALL
    SELECT 'forecast_weather', data_block_id,
           [round_even(latitude * 10, 0)::BIGINT, round_even(longitude * 10, 0)::BIGINT, epoch_us(forecast_datetime)],
           [*COLUMNS(* EXCLUDE (
               line_no, data_block_id, latitude, longitude, origin_datetime, forecast_datetime, hours_ahead
           ))]
    FROM forecast_weather
), copies AS (
    SELECT source, data_block_id, count(*) AS n,
           count(DISTINCT [if(isfinite(cell), cell, NULL) FOR cell IN cells]) AS n_versions
    FROM keyed
    GROUP BY source, data_block_id, key
)
SELECT source, data_block_id, sum(n)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
       max(n) AS max_copies, count(*) FILTER (n_versions > 1) AS n_conflicting_keys
FROM copies
GROUP BY ALL
