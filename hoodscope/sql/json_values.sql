-- The top-level fields of every delivered line that is one JSON object; of a field named twice the last.
SELECT source, file_name, line_no, load_date, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN field.type = 'DOUBLE' THEN 'float'
            ELSE 'integer' END AS json_type,
       field.value ->> '$' AS value
FROM (SELECT 'business' AS source, * FROM business_json UNION ALL SELECT 'checkin', * FROM checkin_json) lines
LEFT JOIN json_each(if(json_valid(line), line, '{}')) field ON true
WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
QUALIFY row_number() OVER (PARTITION BY source, file_name, line_no, field.key ORDER BY field.id DESC) = 1
