-- Every grid point with its weight in the network's loss.
WITH raw AS (SELECT *, count(county) OVER (PARTITION BY county) AS n_points FROM station_grid)
SELECT * EXCLUDE (n_points), (n_points / nullif(avg(n_points) OVER (), 0))::FLOAT AS weight FROM raw
