WITH winners AS (
    SELECT * EXCLUDE (received_at, line_number)
    FROM parse_correction_files
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, file_id DESC, line_number DESC) = 1
)
SELECT * EXCLUDE (hour) FROM finite_readings ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT winners.* REPLACE (coalesce(winners.prediction_unit_id, old.prediction_unit_id) AS prediction_unit_id)
FROM winners
LEFT JOIN meter_readings old USING (row_id)
