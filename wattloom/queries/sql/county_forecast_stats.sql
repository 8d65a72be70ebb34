WITH horizon AS (
    SELECT * EXCLUDE (cos_winddirection_10m, sin_winddirection_10m) FROM county_forecast_weather
), over_targets AS (
    SELECT data_block_id, county,
           avg(COLUMNS(* EXCLUDE (data_block_id, county, datetime))) AS "for_wea_half_\0_mean",
           stddev_samp(COLUMNS(* EXCLUDE (data_block_id, county, datetime))) AS "for_wea_half_\0_std"
    FROM horizon SEMI JOIN kept_readings USING (data_block_id, datetime)
    GROUP BY data_block_id, county
), over_horizon AS (
    SELECT data_block_id, county,
           avg(COLUMNS(* EXCLUDE (data_block_id, county, datetime))) AS "for_wea_full_\0_mean",
           stddev_samp(COLUMNS(* EXCLUDE (data_block_id, county, datetime))) AS "for_wea_full_\0_std"
    FROM horizon
    GROUP BY data_block_id, county
)
SELECT * FROM over_horizon LEFT JOIN over_targets USING (data_block_id, county)
