WITH lines AS (
    SELECT data_block_id, tile_row, tile_col, datetime, latitude, list([
               surface_pressure, shortwave_radiation, diffuse_radiation, direct_solar_radiation,
               cloudcover_total, cloudcover_low, cloudcover_mid
           ]::FLOAT[] ORDER BY longitude) AS line
    FROM clean_observed_weather JOIN station_grid USING (latitude, longitude)
    GROUP BY ALL
)
SELECT data_block_id, tile_row, tile_col, datetime, list(line ORDER BY latitude) AS frame FROM lines GROUP BY ALL
