SELECT measure, lead_hour, count(*) AS n_pairs, avg(forecast - observed) AS bias,
       avg(abs(forecast - observed)) AS mae, sqrt(avg((forecast - observed) ** 2)) AS rmse
FROM forecast_outcomes
WHERE measure IN ('temperature', 'dewpoint', 'direct_solar_radiation', 'cloudcover_total', 'cloudcover_low',
                  'cloudcover_mid', 'windspeed_10m', 'total_precipitation')
GROUP BY ALL
