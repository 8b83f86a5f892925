-- uses: profiles
WITH measured AS (
    SELECT city, state, postal_code, unnest(range(5)) AS measure, unnest([3, 1, 1, 3, 2]) AS weight,
           round(unnest([restaurants, bars, salons, avg_stars, grade_a_share]), 9) AS value
    FROM profiles WHERE businesses >= 5
)
SELECT city, state, postal_code, count(*)::INT AS measures, 100 * sum(weight * standing) / sum(weight) AS score
FROM (
    SELECT *, (rank() OVER (PARTITION BY state, measure ORDER BY value) - 1
               + count(*) OVER (PARTITION BY state, measure, value) / 2)
              / count(*) OVER (PARTITION BY state, measure) AS standing
    FROM measured WHERE value IS NOT NULL
) GROUP BY ALL
