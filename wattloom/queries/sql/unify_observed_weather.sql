WITH known AS (
    SELECT line_no, data_block_id, round_even(COLUMNS('itude$') * 10, 0)::INTEGER, datetime,
           if(isfinite(COLUMNS(* EXCLUDE (line_no, data_block_id, latitude, longitude, datetime))),
              COLUMNS(* EXCLUDE (line_no, data_block_id, latitude, longitude, datetime)), NULL)
    FROM observed_weather
)
SELECT line_no, data_block_id, latitude, longitude, datetime,
       temperature, dewpoint, cloudcover_total, cloudcover_low, cloudcover_mid, direct_solar_radiation,
       rain / 1000 AS rain, snowfall / 1000 AS snowfall, (rain + snowfall) / 1000 AS total_precipitation,
       windspeed_10m,
       windspeed_10m * cos(winddirection_10m * pi() / 180) AS "10_metre_u_wind_component",
       windspeed_10m * sin(winddirection_10m * pi() / 180) AS "10_metre_v_wind_component",
       cos(winddirection_10m * pi() / 180) AS cos_winddirection_10m,
       sin(winddirection_10m * pi() / 180) AS sin_winddirection_10m,
       surface_pressure, shortwave_radiation, diffuse_radiation, history_extra
FROM known
