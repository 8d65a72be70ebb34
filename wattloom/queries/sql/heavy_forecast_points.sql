SELECT latitude, longitude, count(*) AS approx_rows, (SELECT count(*) FROM forecast_weather) AS total_rows
FROM unify_forecast_weather
GROUP BY latitude, longitude
HAVING count(*) * 20 >= (SELECT count(*) FROM forecast_weather)
