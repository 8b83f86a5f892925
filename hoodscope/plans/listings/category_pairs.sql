-- uses: listing_categories
WITH counted AS (SELECT business_id, category, count(*) OVER (PARTITION BY category) AS n FROM listing_categories)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses, a.n AS businesses_a,
       b.n AS businesses_b, count(*) / (a.n + b.n - count(*)) AS overlap,
       count(*) * (SELECT count(DISTINCT business_id) FROM counted) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n HAVING count(*) >= 5
