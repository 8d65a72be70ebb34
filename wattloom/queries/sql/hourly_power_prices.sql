WITH quotes AS (
    SELECT data_block_id, hour(forecast_date)::INTEGER AS hour,
           first(if(isfinite(euros_per_mwh), euros_per_mwh, NULL) ORDER BY line_no) AS quoted
    FROM electricity_prices
    GROUP BY ALL
), filled AS (
    SELECT *, list_avg([
               last_value(quoted IGNORE NULLS) OVER (PARTITION BY data_block_id ORDER BY hour),
               last_value(quoted IGNORE NULLS) OVER (PARTITION BY data_block_id ORDER BY hour DESC)
           ]) AS euros_per_mwh
    FROM (SELECT DISTINCT data_block_id, hour FROM kept_readings)
    LEFT JOIN quotes USING (data_block_id, hour)
)
SELECT data_block_id, hour, euros_per_mwh,
       avg(euros_per_mwh) OVER delivery AS euros_per_mwh_mean,
       stddev_samp(euros_per_mwh) OVER delivery AS euros_per_mwh_std,
       max(euros_per_mwh) OVER delivery AS euros_per_mwh_max,
       quoted IS NULL AND euros_per_mwh IS NOT NULL AS was_filled
FROM filled
WINDOW delivery AS (PARTITION BY data_block_id)
