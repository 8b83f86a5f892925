-- uses: json_values
SELECT source, load_date, field_name, json_type, count(*) AS lines, count(*) / objects AS share,
       load_date = min(load_date) OVER (PARTITION BY source, field_name, json_type) AS is_new
FROM json_values
JOIN (SELECT source, load_date, count(DISTINCT (file_name, line_no)) AS objects FROM json_values GROUP BY ALL)
    USING (source, load_date)
WHERE field_name IS NOT NULL
GROUP BY source, load_date, field_name, json_type, objects
