-- uses: listings, matches
SELECT city, count(*) AS listings, count(*) - count(permits) AS unmatched,
       count(*) FILTER (permits = 1 AND claimants = 1) AS one_to_one,
       count(*) FILTER (permits > 1 OR claimants > 1) AS ambiguous,
       count(*) FILTER (grades > 0) / count(*) AS graded_share
FROM listings
LEFT JOIN (
    SELECT business_id, count(*) AS permits, max(claimants) AS claimants, count(grade) AS grades
    FROM (SELECT *, count(*) OVER (PARTITION BY permit_number) AS claimants FROM matches) GROUP BY business_id
) USING (business_id)
WHERE state = 'nv' AND (is_bar OR is_restaurant) GROUP BY city
