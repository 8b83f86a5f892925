-- uses: listings, checkin_tokens, delivered_checkins
SELECT city, state, postal_code, count(*) AS checkins, count(file_name) AS new_checkins, avg(gap) / 3600 AS avg_hour
FROM (
    SELECT *,
           date_diff('second', lag(checkin_time) OVER (PARTITION BY business_id ORDER BY checkin_time), checkin_time)
               AS gap
    FROM (SELECT * FROM checkin_tokens UNION ALL BY NAME SELECT * FROM delivered_checkins)
    WHERE checkin_time IS NOT NULL
) JOIN listings USING (business_id)
GROUP BY ALL
