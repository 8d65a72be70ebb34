WITH listed AS (
    SELECT round_even(COLUMNS('itude$') * 10, 0)::INTEGER, min(county) AS county FROM station_counties GROUP BY ALL
), lines AS (
    SELECT unnest(list(DISTINCT latitude)) AS latitude, list(DISTINCT longitude) AS longitudes FROM listed
), numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY latitude) - 1)::INTEGER AS lat_index,
           (dense_rank() OVER (ORDER BY longitude) - 1)::INTEGER AS lon_index
    FROM (SELECT latitude, unnest(longitudes) AS longitude FROM lines)
    LEFT JOIN listed USING (latitude, longitude)
)
SELECT *, lat_index // 8 AS tile_row, lon_index // 14 AS tile_col FROM numbered
