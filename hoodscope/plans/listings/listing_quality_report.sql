-- uses: listings
SELECT state, count(*) AS listings, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (coalesce(trim(city, ' '), '') = '') AS no_city,
       count(*) FILTER (coalesce(trim(postal_code, ' '), '') = '') AS no_postal_code,
       count(*) FILTER (coalesce(trim(categories, ' '), '') = '') AS no_categories,
       count(*) FILTER (NOT is_located) AS bad_coordinates,
       count(*) FILTER (stars IS NULL OR stars NOT BETWEEN 1 AND 5) AS bad_stars,
       count(*) FILTER (len([c FOR c IN string_split(categories, ',') IF trim(c, ' ') <> '']) > len(category_set))
           AS repeated_category
FROM listings JOIN (SELECT business_id, count(*) AS copies FROM business GROUP BY ALL) USING (business_id)
GROUP BY state
