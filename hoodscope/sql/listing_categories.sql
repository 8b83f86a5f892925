-- uses: listings
SELECT *, unnest(category_set) AS category FROM listings
