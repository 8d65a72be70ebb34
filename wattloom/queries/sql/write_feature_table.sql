SELECT 'features' AS dataset, coalesce(max(n_rows), 0) AS n_rows, coalesce(sum(n_rows), 0)::BIGINT AS n_values,
       coalesce(sum(n_missing), 0)::BIGINT AS n_missing, 0 AS non_numeric_columns
FROM feature_quality_profile
