-- uses: csv_values
SELECT snapshot_date, column_name, count(*) - count(value) AS null_values,
       count(*) FILTER (regexp_full_match(value, '-?\d+')) AS integer_values,
       count(*) FILTER (regexp_full_match(value, '-?\d+\.\d+')) AS decimal_values,
       count(*) FILTER (strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = value) AS time_values,
       count(value) - integer_values - decimal_values - time_values AS text_values,
       count(*) FILTER (regexp_full_match(value, '0\d+')) AS leading_zero_values,
       CASE count(value) WHEN 0 THEN 'string' WHEN integer_values THEN 'integer'
            WHEN integer_values + decimal_values THEN 'decimal' WHEN time_values THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM csv_values GROUP BY snapshot_date, column_name
