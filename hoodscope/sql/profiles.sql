-- Amenities, ratings and inspection results per neighborhood.
-- uses: listings, matches
SELECT a.*, coalesce(h.graded_permits, 0) AS graded_permits, h.grade_a_share, h.avg_demerits
FROM (
    SELECT city, state, postal_code, count(*) AS businesses, count(*) FILTER (is_bar) AS bars,
           count(*) FILTER (is_restaurant) AS restaurants, count(*) FILTER (is_salon) AS salons,
           avg(stars) AS avg_stars, sum(review_count)::BIGINT AS total_reviews
    FROM listings GROUP BY ALL
) a
LEFT JOIN (
    SELECT [city, state, postal_code]::JSON AS place, count(*) AS graded_permits,
           avg((grade = 'A')::INT) AS grade_a_share, avg(current_demerits) AS avg_demerits
    FROM (SELECT DISTINCT city, state, postal_code, permit_number, grade, current_demerits FROM matches)
    WHERE grade IS NOT NULL GROUP BY ALL
) h ON h.place = [a.city, a.state, a.postal_code]::JSON
