WITH delivered AS (
    SELECT DISTINCT county, is_business, product_type, is_consumption, date_trunc('hour', datetime) AS datetime,
           true AS has_reading
    FROM meter_readings
), missing AS (
    SELECT *, datetime - INTERVAL 1 HOUR * row_number() OVER (
               PARTITION BY county, is_business, product_type, is_consumption ORDER BY datetime
           ) AS run
    FROM filled_target_series
    LEFT JOIN delivered USING (county, is_business, product_type, is_consumption, datetime)
    WHERE target IS NULL
)
SELECT county, is_business, product_type, is_consumption, min(datetime) AS gap_start, max(datetime) AS gap_end,
       count(*) AS n_hours, count(*) - count(has_reading) AS n_absent
FROM missing
GROUP BY county, is_business, product_type, is_consumption, run
