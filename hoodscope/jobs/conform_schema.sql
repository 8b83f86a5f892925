-- uses: csv_records
SELECT * EXCLUDE (file_name, line_no, is_valid)
         REPLACE (upper(rtrim(permit_number, ' ')) AS permit_number, coalesce(city_id, 0) AS city_id)
FROM csv_records WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY snapshot_date, upper(rtrim(permit_number, ' ')) ORDER BY file_name, line_no) = 1
