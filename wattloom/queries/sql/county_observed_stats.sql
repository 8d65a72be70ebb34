SELECT data_block_id, county,
       avg(COLUMNS(* EXCLUDE (data_block_id, county, hour))) AS "his_wea_\0_mean",
       stddev_samp(COLUMNS(* EXCLUDE (data_block_id, county, hour))) AS "his_wea_\0_std"
FROM county_observed_weather
GROUP BY data_block_id, county
