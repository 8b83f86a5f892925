-- uses: listings, listing_categories
WITH nodes AS (
    SELECT path, count(*) AS businesses, avg(stars) AS avg_stars, sum(review_count)::BIGINT AS total_reviews
    FROM (
        SELECT unnest([[], [state], [state, city], [state, city, postal_code]]) AS path, stars, review_count
        FROM listings
        UNION ALL
        SELECT [state, city, postal_code, category], stars, review_count FROM listing_categories
    ) GROUP BY path
)
SELECT ['all', 'state', 'city', 'postal_code', 'category'][len(n.path) + 1] AS level, n.path[1] AS state,
       n.path[2] AS city, n.path[3] AS postal_code, n.path[4] AS category, n.businesses, n.avg_stars, n.total_reviews,
       n.businesses / parent.businesses AS share_of_parent
FROM nodes n LEFT JOIN nodes parent ON if(len(n.path) > 0, n.path[:-2]::JSON, NULL) = parent.path::JSON
