-- uses: listings, latest_permits
SELECT city, count(business_id) AS listings,
       count(*) FILTER (business_id IN (SELECT business_id FROM checkin WHERE date IS NOT NULL))
           AS listings_with_checkins,
       count(permit_number) AS permits, count(DISTINCT facility_id) AS facilities
FROM (
    SELECT city, business_id FROM listings WHERE state = 'nv'
    UNION ALL BY NAME
    SELECT lower(city_name) AS city, permit_number, facility_id FROM latest_permits
) GROUP BY city
