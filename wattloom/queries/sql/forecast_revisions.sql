WITH county_values AS (
    SELECT data_block_id, county, datetime, measure, forecast
    FROM (
        UNPIVOT county_forecast_weather
        ON temperature, dewpoint, direct_solar_radiation, cloudcover_total, cloudcover_low, cloudcover_mid,
           windspeed_10m, total_precipitation
        INTO NAME measure VALUE forecast
    )
)
SELECT newer.data_block_id, county, measure, count(*) AS n_hours, avg(newer.forecast - older.forecast) AS mean_change,
       max(abs(newer.forecast - older.forecast)) AS max_abs_change
FROM county_values newer JOIN county_values older USING (county, datetime, measure)
WHERE older.data_block_id = newer.data_block_id - 1
GROUP BY ALL
