-- uses: newest_listings
SELECT lower(city) AS city, category AS categories, lower(state) AS state, lower(postal_code) AS postal_code, longitude,
       latitude, avg(review_count) AS AverageReview, avg(stars) AS AverageStars,
       sum(review_count)::BIGINT AS TotalReview, count(*) AS BusinessCount
FROM (
    SELECT *, unnest(list_distinct([trim(c, ' ') FOR c IN string_split(lower(categories), ',')])) AS category
    FROM newest_listings
) WHERE category <> '' GROUP BY ALL
