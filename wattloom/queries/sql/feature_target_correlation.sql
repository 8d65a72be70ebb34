WITH pairs AS (
    SELECT is_consumption::INTEGER AS is_consumption, feature,
           if(target IS NULL, NULL, cell)::DOUBLE AS x, if(cell IS NULL, NULL, target)::DOUBLE AS y
    FROM feature_table UNPIVOT INCLUDE NULLS (
        cell FOR feature IN (COLUMNS(* EXCLUDE (row_id, data_block_id, datetime, target, is_consumption)))
    )
)
SELECT is_consumption, feature, count(x) AS n_pairs,
       if(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
