SELECT row_id,
       COLUMNS(o.* EXCLUDE (data_block_id, county, hour)) AS "his_wea_\0",
       COLUMNS(f.* EXCLUDE (data_block_id, county, datetime)) AS "for_wea_\0"
FROM kept_readings
LEFT JOIN county_observed_weather o USING (data_block_id, county, hour)
LEFT JOIN county_forecast_weather f USING (data_block_id, county, datetime)
