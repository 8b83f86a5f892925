-- The same values, each with the declared rule that it breaks, if any.
-- uses: csv_values
SELECT *, CASE
    WHEN value IS NULL
        THEN if(column_name IN ('permit_number', 'facility_id', 'pe', 'search_text', 'city_name'), 'not_null', NULL)
    WHEN length(value) > MAP {
        'permit_number': 9, 'facility_id': 9, 'restaurant_name': 75, 'location_name': 50, 'search_text': 300,
        'address': 35, 'city_name': 35, 'zip_code': 10, 'nciaa': 1, 'plan_review': 4, 'record_status': 2,
        'current_grade': 2, 'previous_grade': 1
    }[column_name] THEN 'length'
    WHEN column_name IN ('pe', 'city_id', 'current_demerits')
        THEN if(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL, NULL, 'type')
    WHEN column_name IN ('latitude', 'longitude')
        THEN if(regexp_full_match(value, '[+-]?[\d.]+') AND try_cast(value AS DECIMAL(12, 8)) IS NOT NULL, NULL, 'type')
    WHEN column_name IN ('date_current', 'date_previous')
        THEN if(strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = value, NULL, 'type')
END AS rule
FROM csv_values
