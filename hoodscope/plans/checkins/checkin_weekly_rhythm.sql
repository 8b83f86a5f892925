-- uses: listed_visits
SELECT *, checkins / sum(checkins) OVER (PARTITION BY city, state, postal_code) AS share
FROM (
    SELECT city, state, postal_code, isodow(checkin_time)::INT AS weekday, hour(checkin_time)::INT AS hour_of_day,
           count(*) AS checkins, count(DISTINCT business_id) AS businesses
    FROM listed_visits GROUP BY ALL
)
