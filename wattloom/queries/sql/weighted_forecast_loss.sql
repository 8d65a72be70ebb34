WITH expected AS (
    SELECT DISTINCT data_block_id,
           unnest(['direct_solar_radiation', 'cloudcover_total', 'cloudcover_low', 'cloudcover_mid']) AS measure
    FROM weather_labels
), errors AS (
    SELECT data_block_id, measure, weight::DOUBLE AS weight, forecast - observed::FLOAT::DOUBLE AS error
    FROM forecast_outcomes JOIN point_weights USING (latitude, longitude)
    WHERE on_target_day AND weight > 0
)
SELECT data_block_id, measure, count(error) AS n_pairs, sum(weight * abs(error)) / sum(weight) AS weighted_mae,
       sum(weight * error * error) / sum(weight) AS weighted_mse
FROM expected LEFT JOIN errors USING (data_block_id, measure)
GROUP BY ALL
