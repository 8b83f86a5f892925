-- uses: listings
SELECT city, state, postal_code, amenity,
       row_number() OVER (
           PARTITION BY city, state, postal_code, amenity ORDER BY stars DESC, review_count DESC NULLS LAST, business_id
       )::INT AS rank,
       business_id, name, stars, review_count
FROM (
    SELECT *, unnest(['bars', 'restaurants', 'salons']) AS amenity,
           unnest([is_bar, is_restaurant, is_salon]) AS competes
    FROM listings
) WHERE competes AND stars IS NOT NULL QUALIFY rank <= 3
