-- uses: listings, visits, matches
SELECT city, state, postal_code, avg(shown_gap) / 3600 AS shown_gap_hours, avg(clean_gap) / 3600 AS clean_gap_hours,
       count(shown_pair) AS shown_grade_rows, count(clean_pair) AS clean_grade_rows
FROM (
    SELECT lower(city) AS city, lower(state) AS state, lower(postal_code) AS postal_code, gap_seconds AS shown_gap
    FROM (SELECT *, unnest(string_split(categories, ',')) FROM business) JOIN visits USING (business_id)
    UNION ALL BY NAME
    SELECT city, state, postal_code, gap_seconds AS clean_gap
    FROM listings LEFT JOIN visits USING (business_id)
    WHERE business_id IN (SELECT business_id FROM checkin WHERE date IS NOT NULL)
    UNION ALL BY NAME
    SELECT lower(city) AS city, lower(state) AS state, lower(postal_code) AS postal_code, true AS shown_pair
    FROM business JOIN restaurant_snapshot ON lower(name) = lower(restaurant_name) AND postal_code = zip_code
    WHERE lower(state) = 'nv' AND current_grade IS NOT NULL
      AND snapshot_date = (SELECT max(snapshot_date) FROM restaurant_snapshot)
    UNION ALL BY NAME
    SELECT city, state, postal_code, true AS clean_pair FROM matches WHERE current_grade IS NOT NULL
)
GROUP BY ALL
