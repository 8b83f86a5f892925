-- uses: listed_visits
SELECT city, state, postal_code, checkin_time::DATE AS checkin_date,
       count(DISTINCT (business_id, checkin_time)) AS checkins, count(DISTINCT business_id) AS businesses
FROM listed_visits GROUP BY ALL
