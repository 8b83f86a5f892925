-- uses: listings, matches
SELECT business_id, permit_number, city, state, lower(name) AS name, postal_code, longitude, latitude, stars,
       review_count, address, current_grade, current_demerits,
       CASE WHEN permit_number IS NOT NULL THEN 'graded'
            WHEN business_id IN (SELECT business_id FROM matches) THEN 'ungraded'
            ELSE 'unmatched' END AS match_status
FROM listings
LEFT JOIN (SELECT business_id, permit_number, current_grade, current_demerits FROM matches WHERE grade IS NOT NULL)
    USING (business_id)
WHERE state = 'nv'
