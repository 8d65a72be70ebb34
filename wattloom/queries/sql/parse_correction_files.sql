SELECT file_id, line_number, received_at, row_id, data_block_id, county, is_business, product_type,
       is_consumption, datetime, target, prediction_unit_id
FROM checked_correction_lines
WHERE reason IS NULL
