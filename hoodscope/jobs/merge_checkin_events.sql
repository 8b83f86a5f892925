-- uses: checkin_tokens, delivered_checkins
SELECT business_id, checkin_time, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (SELECT * FROM checkin_tokens UNION ALL BY NAME SELECT * FROM delivered_checkins)
WHERE business_id IS NOT NULL AND checkin_time IS NOT NULL GROUP BY ALL
