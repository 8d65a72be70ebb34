WITH counted AS (
    SELECT county, coalesce(p.n, 0) AS n_points, coalesce(r.n, 0) AS n_readings
    FROM (SELECT county, count(*) AS n FROM station_grid WHERE county IS NOT NULL GROUP BY county) p
    FULL JOIN (SELECT county, count(*) AS n FROM kept_readings GROUP BY county) r USING (county)
)
SELECT *,
       CASE
           WHEN n_points > 0 THEN 'own'
           WHEN county = 12 AND 6 IN (SELECT county FROM counted WHERE n_points > 0 AND n_readings > 0) THEN 'donor'
           ELSE 'none'
       END AS weather_source
FROM counted
