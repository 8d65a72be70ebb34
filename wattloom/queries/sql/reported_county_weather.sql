-- Each county's mean observations, for exactly the times that were reported.
SELECT data_block_id, county, datetime, count(*) AS n_points,
       avg(COLUMNS(w.* EXCLUDE (data_block_id, latitude, longitude, datetime)))
FROM first_observations w JOIN station_grid USING (latitude, longitude)
WHERE county IS NOT NULL
GROUP BY ALL
