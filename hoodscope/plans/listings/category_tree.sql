-- uses: listing_categories
WITH RECURSIVE ordered AS (
    SELECT category, count(*) AS businesses, row_number() OVER (ORDER BY count(*) DESC, category) AS place
    FROM listing_categories GROUP BY category
), members AS (
    SELECT business_id, ordered.* FROM listing_categories JOIN ordered USING (category)
), parents AS (
    SELECT category, arg_max(candidate, place) AS parent
    FROM (
        SELECT c.category, p.category AS candidate, p.place
        FROM members c JOIN members p ON c.business_id = p.business_id AND p.place < c.place
        GROUP BY c.category, c.businesses, p.category, p.place HAVING count(*) * 100 >= c.businesses * 80
    ) GROUP BY category
), lineage(category, ancestor, steps) AS (
    SELECT category, category, 0 FROM ordered
    UNION ALL
    SELECT lineage.category, parent, steps + 1 FROM lineage JOIN parents ON parents.category = lineage.ancestor
)
SELECT category, businesses, parent, root, depth, descendants
FROM ordered LEFT JOIN parents USING (category)
JOIN (SELECT category, arg_max(ancestor, steps) AS root, max(steps) AS depth FROM lineage GROUP BY ALL) USING (category)
JOIN (SELECT ancestor AS category, count(*) - 1 AS descendants FROM lineage GROUP BY ALL) USING (category)
