WITH angles AS (
    SELECT *, 2 * pi() * (month(datetime) - 1) / 12 AS of_month, 2 * pi() * hour(datetime) / 24 AS of_hour,
           2 * pi() * epoch(datetime - TIMESTAMP '2023-02-13 18:00:00') / 86400 / 29.53059 AS of_moon
    FROM clean_forecast_weather JOIN station_grid USING (latitude, longitude)
), lines AS (
    SELECT data_block_id, tile_row, tile_col, datetime, latitude, list([
               direct_solar_radiation, temperature, dewpoint, cloudcover_total, cloudcover_low, cloudcover_mid,
               total_precipitation, cloudcover_high, "10_metre_u_wind_component", "10_metre_v_wind_component",
               cos(of_month), sin(of_month), cos(of_moon), sin(of_moon), cos(of_hour), sin(of_hour)
           ]::FLOAT[] ORDER BY longitude) AS line
    FROM angles
    GROUP BY ALL
)
SELECT data_block_id, tile_row, tile_col, datetime,
       date_diff('hour', forecast_from, datetime)::INTEGER AS elapsed_hours, list(line ORDER BY latitude) AS frame
FROM lines JOIN block_anchors USING (data_block_id)
GROUP BY ALL
