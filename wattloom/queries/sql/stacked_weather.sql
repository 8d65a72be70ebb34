SELECT source, line_no, data_block_id, latitude, longitude, datetime, hours_ahead,
       "10_metre_u_wind_component", "10_metre_v_wind_component", cloudcover_high, cloudcover_low, cloudcover_mid,
       cloudcover_total, dewpoint, diffuse_radiation, direct_solar_radiation, forecast_extra, history_extra, rain,
       shortwave_radiation, snowfall, surface_pressure, temperature, total_precipitation, windspeed_10m
FROM (
    SELECT 'observed_weather' AS source, * FROM unify_observed_weather
    UNION ALL BY NAME
    SELECT 'forecast_weather' AS source, * FROM unify_forecast_weather
)
