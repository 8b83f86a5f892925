-- The newest version of every listing; load_date is null where that is the one in business.
-- uses: listing_lines
SELECT * EXCLUDE (file_name, line_no, status)
FROM (SELECT * FROM business UNION ALL BY NAME SELECT * FROM listing_lines WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY business_id
                           ORDER BY load_date DESC NULLS LAST, file_name DESC, line_no DESC) = 1
