-- uses: listings, matches
SELECT chain, locations, states, avg_stars, count(grade) AS graded_permits,
       count(*) FILTER (grade = 'A') AS grade_a_permits, avg(current_demerits) AS avg_demerits
FROM (
    SELECT lower(trim(name, ' ')) AS chain, count(*) AS locations, count(DISTINCT state) AS states,
           avg(stars) AS avg_stars
    FROM listings GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT trim(name, ' ') AS chain, permit_number, grade, current_demerits
    FROM matches WHERE grade IS NOT NULL
) USING (chain)
WHERE chain <> '' AND locations >= 3 GROUP BY ALL
