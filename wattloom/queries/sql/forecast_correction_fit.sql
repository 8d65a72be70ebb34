WITH pairs AS (
    SELECT * FROM forecast_outcomes
    WHERE on_target_day
      AND measure IN ('temperature', 'direct_solar_radiation', 'cloudcover_total', 'cloudcover_low', 'cloudcover_mid')
), lines AS (
    SELECT latitude, longitude, measure,
           regr_intercept(observed, forecast) AS intercept, regr_slope(observed, forecast) AS slope
    FROM pairs
    GROUP BY ALL
    HAVING max(forecast) - min(forecast) >= 1e-6
)
SELECT latitude, longitude, measure, count(*) AS n_pairs, intercept, slope,
       sqrt(avg((observed - forecast) ** 2)) AS rmse_before,
       sqrt(avg((observed - intercept - slope * forecast) ** 2)) AS rmse_after
FROM pairs LEFT JOIN lines USING (latitude, longitude, measure)
GROUP BY ALL
