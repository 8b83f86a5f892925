-- uses: listed_visits
WITH months AS (
    SELECT city, state, postal_code, month_start::DATE AS month_start,
           coalesce(counts[month_start], 0)::BIGINT AS checkins
    FROM (
        SELECT city, state, postal_code, histogram(month) AS counts,
               unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month_start
        FROM (SELECT *, date_trunc('month', checkin_time)::TIMESTAMP AS month FROM listed_visits)
        GROUP BY city, state, postal_code
    )
)
SELECT *, avg(checkins) OVER (in_order ROWS 2 PRECEDING) AS moving_avg,
       checkins / nullif(lag(checkins, 12) OVER in_order, 0) AS year_ratio
FROM months WINDOW in_order AS (PARTITION BY city, state, postal_code ORDER BY month_start)
