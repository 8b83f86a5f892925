-- uses: listings, nearby
SELECT nearby.business_id, count(*) FILTER (is_bar) AS bars, count(*) FILTER (is_restaurant) AS restaurants,
       count(*) FILTER (is_salon) AS salons, min(metres) FILTER (is_restaurant) AS nearest_restaurant_m
FROM nearby LEFT JOIN listings other ON other.business_id = nullif(other_id, nearby.business_id)
WHERE metres <= 500 GROUP BY nearby.business_id
