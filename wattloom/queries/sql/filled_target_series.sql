WITH hourly AS (
    SELECT county, is_business, product_type, is_consumption, date_trunc('hour', datetime) AS datetime,
           first(target ORDER BY row_id) AS target
    FROM finite_readings
    GROUP BY ALL
), timeline AS (
    SELECT county, is_business, product_type, is_consumption,
           unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
    FROM hourly
    GROUP BY county, is_business, product_type, is_consumption
), filled AS (
    SELECT *,
           last_value(target IGNORE NULLS) OVER (series ORDER BY datetime) AS forward_filled,
           last_value(target IGNORE NULLS) OVER (series ORDER BY datetime DESC) AS backward_filled
    FROM timeline
    LEFT JOIN hourly USING (county, is_business, product_type, is_consumption, datetime)
    WINDOW series AS (PARTITION BY county, is_business, product_type, is_consumption)
)
SELECT *, list_avg([forward_filled, backward_filled]) AS nearest_filled FROM filled
