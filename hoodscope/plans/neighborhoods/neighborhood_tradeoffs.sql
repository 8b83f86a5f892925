-- uses: listings
WITH competitors AS (
    SELECT city, state, postal_code, count(*) FILTER (is_bar OR is_restaurant OR is_salon) AS amenities,
           avg(stars) AS avg_stars, len(list_distinct(flatten(list(category_set)))) AS variety
    FROM listings GROUP BY city, state, postal_code HAVING count(*) >= 5 AND count(stars) > 0
)
SELECT * FROM competitors a
WHERE NOT EXISTS (
    SELECT 1 FROM competitors b
    WHERE b.state IS NOT DISTINCT FROM a.state AND b.city IS NOT DISTINCT FROM a.city
      AND b.amenities >= a.amenities AND round(b.avg_stars, 9) >= round(a.avg_stars, 9) AND b.variety >= a.variety
      AND (b.amenities > a.amenities OR round(b.avg_stars, 9) > round(a.avg_stars, 9) OR b.variety > a.variety)
)
