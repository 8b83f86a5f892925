-- uses: listed_visits
WITH days AS (
    SELECT city, state, postal_code, checkin_date, sum(n)::BIGINT AS checkins,
           first(business_id ORDER BY n DESC, business_id) AS top_business_id
    FROM (
        SELECT city, state, postal_code, checkin_time::DATE AS checkin_date, business_id, count(*) AS n
        FROM listed_visits GROUP BY ALL
    ) GROUP BY ALL
)
SELECT city, state, postal_code, checkin_date, checkins,
       coalesce(sum(checkins)
                OVER (in_order RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28
           AS usual,
       top_business_id
FROM days WINDOW in_order AS (PARTITION BY city, state, postal_code ORDER BY checkin_date)
QUALIFY checkins >= 5 AND checkins >= 4 * usual AND checkin_date - min(checkin_date) OVER in_order >= 28
