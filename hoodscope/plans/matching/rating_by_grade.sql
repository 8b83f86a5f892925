-- uses: matches
SELECT grade, count(*) AS pairs, count(DISTINCT business_id) AS businesses, count(DISTINCT permit_number) AS permits,
       avg(stars) AS avg_stars, avg(current_demerits) AS avg_demerits
FROM matches WHERE grade IS NOT NULL GROUP BY grade
