-- uses: csv_checks
SELECT file_name, line_no, column_name, rule, value AS raw_value FROM csv_checks WHERE rule IS NOT NULL
