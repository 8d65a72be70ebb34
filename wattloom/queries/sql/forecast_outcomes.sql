-- Every known clean forecast value, next to the value that the lowest block to cover its hour observed.
WITH forecast_values AS (
    UNPIVOT clean_forecast_weather
    ON COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime)) INTO NAME measure VALUE forecast
), recorded AS (
    SELECT * EXCLUDE (data_block_id)
    FROM observed_values
    SEMI JOIN (SELECT datetime, min(data_block_id) AS data_block_id FROM clean_observed_weather GROUP BY datetime)
        USING (data_block_id, datetime)
)
SELECT data_block_id, latitude, longitude, measure, forecast, observed,
       (date_diff('hour', forecast_from, datetime) + 1)::INTEGER AS lead_hour,
       datetime::DATE = anchor::DATE AS on_target_day
FROM forecast_values
JOIN recorded USING (latitude, longitude, datetime, measure)
JOIN block_anchors USING (data_block_id)
