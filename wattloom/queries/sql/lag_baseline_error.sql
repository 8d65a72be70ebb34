SELECT county, is_business, is_consumption, count(*) AS n_rows, count(rev_target - target) AS n_scored,
       avg(rev_target - target) AS bias, avg(abs(rev_target - target)) AS mae,
       sqrt(avg((rev_target - target) ** 2)) AS rmse
FROM lagged_targets
GROUP BY ALL
