SELECT snapshot_date, regexp_replace(lower(trim(zip_code, ' ')), '-[0-9]{4}$', '') AS zip, count(*) AS permits,
       count(DISTINCT facility_id) AS facilities, avg((upper(trim(current_grade, ' ')) = 'A')::INT) AS grade_a_share,
       avg(current_demerits) AS avg_demerits, max(current_demerits) AS max_demerits,
       count(*) FILTER (date_current IS NULL OR snapshot_date - date_current::DATE > 365) AS overdue
FROM (SELECT DISTINCT * FROM restaurant_snapshot) GROUP BY ALL
