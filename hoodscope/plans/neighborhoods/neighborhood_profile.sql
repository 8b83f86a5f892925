-- uses: profiles, listed_visits
SELECT city, state, postal_code, businesses, bars, restaurants, salons, avg_stars, total_reviews, avg_gap_hours,
       graded_permits, grade_a_share, avg_demerits
FROM profiles
LEFT JOIN (
    SELECT [city, state, postal_code]::JSON AS place, avg(gap_seconds) / 3600 AS avg_gap_hours
    FROM listed_visits GROUP BY ALL
) ON place = [city, state, postal_code]::JSON
