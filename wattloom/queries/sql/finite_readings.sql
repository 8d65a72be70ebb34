-- All readings, with null for targets that are not finite.
SELECT * REPLACE (if(isfinite(target), target, NULL) AS target), hour(datetime)::INTEGER AS hour
FROM meter_readings
