-- uses: listing_categories
SELECT state, city, category, count(*) AS businesses, sum(review_count)::BIGINT AS total_reviews,
       avg(review_count) AS avg_reviews, avg(stars) AS avg_stars,
       sum(stars * review_count) FILTER (review_count > 0)
           / sum(review_count) FILTER (review_count > 0 AND stars IS NOT NULL) AS weighted_stars
FROM listing_categories GROUP BY ALL
