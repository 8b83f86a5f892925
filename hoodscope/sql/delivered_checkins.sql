-- Every valid time of every usable line of the check-in deliveries.
-- uses: json_values
SELECT file_name, line_no, token_no::INT AS token_no, load_date, business_id,
       try_strptime(trim(token, E' \t\r\n\f'), '%Y-%m-%d %H:%M:%S') AS checkin_time
FROM (
    SELECT file_name, line_no, load_date, id.value AS business_id, unnest(string_split(times.value, ',')) AS token,
           generate_subscripts(string_split(times.value, ','), 1) AS token_no
    FROM json_values id JOIN json_values times USING (source, file_name, line_no, load_date, json_type)
    WHERE source = 'checkin' AND json_type = 'string' AND id.field_name = 'business_id' AND times.field_name = 'date'
)
WHERE regexp_full_match(token, '\s*\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\s*') AND checkin_time IS NOT NULL
