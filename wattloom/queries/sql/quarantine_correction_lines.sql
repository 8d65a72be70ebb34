SELECT file_id, line_number, file_name, reason, line FROM checked_correction_lines WHERE reason IS NOT NULL
