SELECT * EXCLUDE (elapsed_hours) FROM forecast_windows WHERE elapsed_hours BETWEEN 21 AND 44
