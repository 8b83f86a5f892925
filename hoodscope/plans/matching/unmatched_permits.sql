-- uses: listings, latest_permits, matches
SELECT permit_number, restaurant_name, zip_code, current_grade,
       CASE WHEN restaurant_name IS NULL THEN 'no_name'
            WHEN zip_code IS NULL THEN 'no_zip'
            WHEN lower(restaurant_name) IN (SELECT lower(name) FROM listings WHERE state = 'nv') THEN 'other_zip'
            ELSE 'unknown_name' END AS reason
FROM latest_permits ANTI JOIN matches USING (permit_number)
WHERE current_grade IS NOT NULL
