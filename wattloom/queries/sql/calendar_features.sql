WITH parts AS (
    SELECT row_id, datetime::DATE AS date,
           year(datetime)::INTEGER AS year, month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day,
           (isodow(datetime) - 1)::INTEGER AS weekday, hour(datetime)::INTEGER AS hour,
           fmod((floor(epoch(datetime)) - epoch(TIMESTAMP '2023-02-13 18:00:00')) / 86400, 29.53059) AS lunarday
    FROM meter_readings
)
SELECT * EXCLUDE (date),
       cos(2 * pi() * (year - 2021) / 100) AS cos_year, sin(2 * pi() * (year - 2021) / 100) AS sin_year,
       cos(2 * pi() * (month - 1) / 12) AS cos_month, sin(2 * pi() * (month - 1) / 12) AS sin_month,
       cos(2 * pi() * (day - 1) / day(last_day(date))) AS cos_day,
       sin(2 * pi() * (day - 1) / day(last_day(date))) AS sin_day,
       cos(2 * pi() * weekday / 7) AS cos_weekday, sin(2 * pi() * weekday / 7) AS sin_weekday,
       cos(2 * pi() * hour / 24) AS cos_hour, sin(2 * pi() * hour / 24) AS sin_hour,
       cos(2 * pi() * lunarday / 29.53059) AS cos_lunarday, sin(2 * pi() * lunarday / 29.53059) AS sin_lunarday,
       weekday >= 5
           OR date::VARCHAR IN ('2021-04-02', '2022-04-15', '2023-04-07', '2024-03-29')
           OR year BETWEEN 2021 AND 2024
               AND month * 100 + day IN (101, 224, 501, 623, 624, 820, 1224, 1225, 1226) AS is_holiday
FROM parts
