WITH required AS (
    SELECT data_block_id, 'revealed_targets' AS source,
           (data_block_id - 2, county, is_business, product_type, is_consumption, hour) IN (
               SELECT data_block_id, county, is_business, product_type, is_consumption, hour FROM finite_readings
           ) AS is_present
    FROM (SELECT DISTINCT data_block_id, county, is_business, product_type, is_consumption, hour FROM kept_readings)
    UNION ALL
    SELECT data_block_id, 'client_snapshots', (data_block_id, county, is_business, product_type) IN (
               SELECT data_block_id, county, is_business, product_type FROM client_snapshots
           )
    FROM aligned_clients
    UNION ALL
    SELECT data_block_id, 'electricity_prices',
           (data_block_id, hour) IN (SELECT data_block_id, hour(forecast_date)::INTEGER FROM electricity_prices)
    FROM hourly_power_prices
    UNION ALL
    SELECT data_block_id, 'observed_weather', (data_block_id, latitude, longitude, datetime) IN (
               SELECT data_block_id, latitude, longitude, datetime FROM unify_observed_weather
           )
    FROM clean_observed_weather
    UNION ALL
    SELECT data_block_id, 'forecast_weather', (data_block_id, latitude, longitude, datetime) IN (
               SELECT data_block_id, latitude, longitude, datetime FROM unify_forecast_weather
           )
    FROM clean_forecast_weather
)
SELECT data_block_id, source, count(*) AS n_required, count(*) FILTER (is_present) AS n_present,
       count(*) FILTER (NOT is_present) AS n_absent
FROM required
GROUP BY ALL
