-- Every data line of the correction files, with its typed fields and its first fault, if any.
WITH lines AS (
    SELECT file_id, received_at, file_name, rtrim(split_part(body, chr(10), 1), chr(13)) AS header,
           rtrim(unnest(string_split(body, chr(10))), chr(13)) AS line,
           generate_subscripts(string_split(body, chr(10)), 1)::INTEGER AS line_number
    FROM (SELECT DISTINCT * FROM correction_files)
), split AS (
    SELECT *, [lower(trim(title, ' ')) FOR title IN string_split(header, ',')] AS titles,
           [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
           [if(regexp_full_match(field, ' *[0-9]+ *'), field, NULL) FOR field IN string_split(line, ',')] AS digits
    FROM lines
    WHERE line_number > 1 AND line NOT IN ('', header)
), typed AS (
    SELECT *,
           try_cast(digits[list_position(titles, 'row_id')] AS BIGINT) AS row_id,
           try_cast(digits[list_position(titles, 'data_block_id')] AS BIGINT) AS data_block_id,
           try_cast(digits[list_position(titles, 'county')] AS BIGINT) AS county,
           try_cast(digits[list_position(titles, 'is_business')] AS INTEGER) AS is_business,
           try_cast(digits[list_position(titles, 'product_type')] AS INTEGER) AS product_type,
           try_cast(digits[list_position(titles, 'is_consumption')] AS INTEGER) AS is_consumption,
           try_cast(digits[list_position(titles, 'prediction_unit_id')] AS BIGINT) AS prediction_unit_id,
           replace(fields[list_position(titles, 'datetime')], 'T', ' ') AS time_text,
           fields[list_position(titles, 'target')] AS target_text
    FROM split
)
SELECT *, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS datetime,
       if(isfinite(try_cast(target_text AS DOUBLE)), try_cast(target_text AS DOUBLE), NULL) AS target,
       CASE
           WHEN NOT list_has_all(titles, ['row_id', 'data_block_id', 'county', 'is_business', 'product_type',
                                          'is_consumption', 'datetime', 'target']) THEN 'missing_column'
           WHEN len(fields) <> len(titles) THEN 'field_count'
           WHEN list_count([row_id, data_block_id, county, is_business, product_type, is_consumption]) < 6
               THEN 'bad_integer'
           WHEN strftime(datetime, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time_text
               OR length(time_text) <> 19 OR year(datetime) < 1 THEN 'bad_datetime'
           WHEN NOT regexp_full_match(target_text, '(-?[0-9]+(\.[0-9]+)?|NaN)?') THEN 'bad_target'
       END AS reason
FROM typed
