WITH lines AS (
    SELECT tile_row, tile_col, latitude, list(weight ORDER BY longitude) AS line FROM point_weights GROUP BY ALL
)
SELECT tile_row, tile_col, list(line ORDER BY latitude) AS w FROM lines GROUP BY ALL
