WITH named AS (
    SELECT row_id, ['weekday_' || weekday, 'product_type_' || product_type, 'month_' || month, 'hour_' || hour] AS own,
           (SELECT coalesce(list(indicator ORDER BY position), []) FROM category_vocabulary) AS known
    FROM meter_readings JOIN calendar_features USING (row_id)
)
SELECT row_id, [list_contains(own, indicator)::FLOAT FOR indicator IN known] AS indicators FROM named
