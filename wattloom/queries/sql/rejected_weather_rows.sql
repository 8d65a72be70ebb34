SELECT source, line_no, data_block_id,
       CASE
           WHEN anchor IS NULL THEN 'block_not_kept'
           WHEN lat_index IS NULL THEN 'off_grid'
           WHEN datetime < if(source = 'observed_weather', observed_from, forecast_from) THEN 'too_old'
           WHEN datetime > if(source = 'observed_weather', observed_to, forecast_to) THEN 'too_new'
           WHEN datetime <> date_trunc('hour', datetime) THEN 'off_hour'
           WHEN line_no > min(line_no) OVER (PARTITION BY source, data_block_id, latitude, longitude, datetime)
               THEN 'repeat'
       END AS reason
FROM stacked_weather
LEFT JOIN block_anchors USING (data_block_id)
LEFT JOIN station_grid USING (latitude, longitude)
QUALIFY reason IS NOT NULL
