-- uses: latest_permits
SELECT * FROM (
    SELECT unnest([
               if(rtrim(strip_accents(lower(restaurant_name)), ' ') = 'cafe zumbrela'
                  AND rtrim(record_status, ' ') = '01', 'by_name', NULL),
               if(rtrim(strip_accents(lower(location_name)), ' ') = 'quorvane grand terminal'
                  AND rtrim(strip_accents(lower(address)), ' ') = '100 quorvane way', 'by_site', NULL),
               if(rtrim(zip_code, ' ') = '85000' AND rtrim(strip_accents(lower(current_grade)), ' ') = 'a',
                  'by_zip', NULL),
               if(city_id = 1 AND pe = 1000 AND current_demerits = 0, 'by_kind', NULL)
           ]) AS lookup,
           permit_number, restaurant_name, location_name, address, city_id, pe, zip_code, record_status,
           current_grade, current_demerits
    FROM latest_permits
) WHERE lookup IS NOT NULL
