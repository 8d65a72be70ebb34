WITH categories AS (
    UNPIVOT (
        SELECT row_id, weekday, product_type, month, c.hour FROM kept_readings JOIN calendar_features c USING (row_id)
    )
    ON weekday, product_type, month, hour INTO NAME feature VALUE level
), indicators AS (
    PIVOT (SELECT row_id, feature || '_' || level AS indicator FROM categories)
    ON indicator IN (
        weekday_0, weekday_1, weekday_2, weekday_3, weekday_4, weekday_5, weekday_6,
        product_type_0, product_type_1, product_type_2, product_type_3,
        month_1, month_2, month_3, month_4, month_5, month_6, month_7, month_8, month_9, month_10, month_11, month_12,
        hour_0, hour_1, hour_2, hour_3, hour_4, hour_5, hour_6, hour_7, hour_8, hour_9, hour_10, hour_11,
        hour_12, hour_13, hour_14, hour_15, hour_16, hour_17, hour_18, hour_19, hour_20, hour_21, hour_22, hour_23
    )
    USING count(*) GROUP BY row_id
), joined AS (
    SELECT *
    FROM (SELECT row_id, data_block_id, datetime, county, is_business, is_consumption, target FROM kept_readings)
    JOIN (SELECT * EXCLUDE (year, cos_year, sin_year, month, weekday, hour) FROM calendar_features) USING (row_id)
    JOIN indicators USING (row_id)
    JOIN capacity_ratios USING (row_id)
    JOIN price_features USING (row_id)
    JOIN weather_features USING (row_id)
    JOIN county_observed_stats USING (data_block_id, county)
    JOIN county_forecast_stats USING (data_block_id, county)
)
SELECT row_id, data_block_id, datetime, COLUMNS(* EXCLUDE (row_id, data_block_id, datetime))::FLOAT FROM joined
