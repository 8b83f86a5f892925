-- uses: listings, visits
SELECT city, state, postal_code, avg(gap_seconds) / 3600 AS avg_hour
FROM listings LEFT JOIN visits USING (business_id)
WHERE business_id IN (SELECT business_id FROM checkin WHERE date IS NOT NULL)
GROUP BY ALL
