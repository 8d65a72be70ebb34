WITH counted AS (
    SELECT data_block_id, min(datetime) AS first_time, min(datetime)::DATE::TIMESTAMP AS anchor,
           count(DISTINCT hour) AS n_hours, count(DISTINCT county) AS n_counties,
           count(DISTINCT (county, is_business, product_type)) AS n_segments,
           count(DISTINCT (county, is_business, product_type, is_consumption, hour)) AS n_series_hours
    FROM kept_readings
    GROUP BY data_block_id
)
SELECT data_block_id, first_time, anchor,
       anchor - INTERVAL 37 HOUR AS observed_from, anchor - INTERVAL 14 HOUR AS observed_to,
       anchor - INTERVAL 21 HOUR AS forecast_from, anchor + INTERVAL 25 HOUR AS forecast_to,
       n_hours, n_counties, n_segments, n_series_hours
FROM counted
