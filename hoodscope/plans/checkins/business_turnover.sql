-- uses: listed_visits
SELECT city, state, postal_code, date_trunc('quarter', checkin_time)::DATE AS quarter_start,
       count(DISTINCT business_id) AS active, count(*) FILTER (seq = 1) AS appeared,
       count(*) FILTER (is_last AND silent_days > 180) AS fell_silent
FROM (
    SELECT *, seq = max(seq) OVER (PARTITION BY business_id) AS is_last,
           (SELECT max(load_date) FROM checkin) - checkin_time::DATE AS silent_days
    FROM listed_visits
) GROUP BY ALL
