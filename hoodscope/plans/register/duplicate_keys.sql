-- uses: csv_values
SELECT snapshot_date, permit_number, count(*) AS records, count(DISTINCT rest) AS variants
FROM (
    SELECT snapshot_date, upper(rtrim(max(value) FILTER (column_name = 'permit_number'), ' ')) AS permit_number,
           list(value ORDER BY column_name) FILTER (column_name <> 'permit_number') AS rest
    FROM csv_values GROUP BY snapshot_date, file_name, line_no
)
WHERE permit_number IS NOT NULL GROUP BY ALL HAVING count(*) > 1
