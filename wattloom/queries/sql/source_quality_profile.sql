WITH cells AS (
    SELECT 'meter_readings' AS source, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM meter_readings) ON COLUMNS(*))
    UNION ALL
    SELECT 'client_snapshots', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM client_snapshots) ON COLUMNS(*))
    UNION ALL
    SELECT 'observed_weather', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM observed_weather) ON COLUMNS(*))
    UNION ALL
    SELECT 'forecast_weather', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM forecast_weather) ON COLUMNS(*))
    UNION ALL
    SELECT 'electricity_prices', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM electricity_prices) ON COLUMNS(*))
    UNION ALL
    SELECT 'gas_prices', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM gas_prices) ON COLUMNS(*))
    UNION ALL
    SELECT 'station_counties', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM station_counties) ON COLUMNS(*))
)
SELECT source, name AS column_name, value[1] IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_numeric, count(*) AS n_rows,
       count(*) FILTER (value[2] IS NULL) AS n_null,
       count(*) FILTER (value[1] = 'DOUBLE' AND value[2] LIKE '%nan') AS n_nan,
       count(*) FILTER (value[1] = 'DOUBLE' AND value[2] LIKE '%inf') AS n_infinite
FROM cells
GROUP BY ALL
