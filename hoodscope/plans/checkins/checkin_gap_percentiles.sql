-- uses: listed_visits
SELECT city, state, postal_code, len(sorted) AS gaps, sorted[(len(sorted) * 50 + 99) // 100] AS p50_seconds,
       sorted[(len(sorted) * 90 + 99) // 100] AS p90_seconds, sorted[(len(sorted) * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT city, state, postal_code, list(gap_seconds ORDER BY gap_seconds) AS sorted
    FROM listed_visits WHERE gap_seconds IS NOT NULL GROUP BY ALL
)
