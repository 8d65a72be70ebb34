SELECT data_block_id, n_rows, sum(n_values)::BIGINT AS n_values, sum(n_missing)::BIGINT AS n_missing
FROM tensor_quality_profile
JOIN (SELECT data_block_id, count(*) AS n_rows FROM weather_labels GROUP BY ALL) USING (data_block_id)
GROUP BY ALL
