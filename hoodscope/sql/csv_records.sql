-- One typed row per record of the register files.
-- uses: csv_checks
SELECT file_name, line_no, snapshot_date, is_valid,
       v['permit_number'] AS permit_number, v['facility_id'] AS facility_id, v['pe']::INT AS pe,
       v['restaurant_name'] AS restaurant_name, v['location_name'] AS location_name, v['search_text'] AS search_text,
       v['address'] AS address, v['latitude']::DECIMAL(12, 8) AS latitude, v['longitude']::DECIMAL(12, 8) AS longitude,
       v['city_id']::INT AS city_id, v['city_name'] AS city_name, v['zip_code'] AS zip_code, v['nciaa'] AS nciaa,
       v['plan_review'] AS plan_review, v['record_status'] AS record_status, v['current_grade'] AS current_grade,
       v['current_demerits']::INT AS current_demerits, v['date_current']::TIMESTAMP AS date_current,
       v['previous_grade'] AS previous_grade, v['date_previous']::TIMESTAMP AS date_previous
FROM (
    SELECT file_name, line_no, snapshot_date, count(rule) = 0 AS is_valid,
           map_from_entries(list({'k': column_name, 'v': if(rule = 'type', NULL, value)})) AS v
    FROM csv_checks GROUP BY ALL
)
