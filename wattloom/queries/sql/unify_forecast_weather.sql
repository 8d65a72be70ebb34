WITH known AS (
    SELECT line_no, data_block_id, round_even(COLUMNS('itude$') * 10, 0)::INTEGER, forecast_datetime, hours_ahead,
           if(isfinite(COLUMNS('temp|dew|cloud|wind|solar|snow|precipitation|extra')),
              COLUMNS('temp|dew|cloud|wind|solar|snow|precipitation|extra'), NULL)
    FROM forecast_weather
)
SELECT line_no, data_block_id, latitude, longitude, forecast_datetime AS datetime, hours_ahead,
       temperature, dewpoint, cloudcover_total, cloudcover_low, cloudcover_mid, direct_solar_radiation,
       if(total_precipitation - snowfall < 0, 0, total_precipitation - snowfall) AS rain,
       snowfall, total_precipitation,
       sqrt(u_wind_component_10m ** 2 + v_wind_component_10m ** 2) AS windspeed_10m,
       u_wind_component_10m AS "10_metre_u_wind_component", v_wind_component_10m AS "10_metre_v_wind_component",
       u_wind_component_10m / (windspeed_10m + 1e-7) AS cos_winddirection_10m,
       v_wind_component_10m / (windspeed_10m + 1e-7) AS sin_winddirection_10m,
       cloudcover_high, forecast_extra
FROM known
