-- uses: listing_categories
SELECT city, category AS categories, state, postal_code, longitude, latitude, avg(review_count) AS AverageReview,
       avg(stars) AS AverageStars, sum(review_count)::BIGINT AS TotalReview, count(*) AS BusinessCount
FROM listing_categories GROUP BY ALL
