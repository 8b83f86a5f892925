-- One row per record of the register files and declared column, with the field as text.
WITH split AS (
    SELECT file_name, line_no, snapshot_date,
           [CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '\"', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ';', '("(?:\\"|[^"])*"|[^;]*);', 1)] AS fields
    FROM restaurant_csv WHERE line <> ''
)
SELECT r.file_name, r.line_no, r.snapshot_date, column_name,
       nullif(r.fields[list_position([lower(f) FOR f IN h.fields], column_name)], '') AS value
FROM split r JOIN split h ON r.file_name = h.file_name AND h.line_no = 1 AND r.line_no > 1,
     unnest(['permit_number', 'facility_id', 'pe', 'restaurant_name', 'location_name', 'search_text', 'address',
             'latitude', 'longitude', 'city_id', 'city_name', 'zip_code', 'nciaa', 'plan_review', 'record_status',
             'current_grade', 'current_demerits', 'date_current', 'previous_grade', 'date_previous']) c(column_name)
