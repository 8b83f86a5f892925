-- uses: nearby
WITH RECURSIVE near AS (
    SELECT * FROM nearby WHERE metres <= 100
), cores AS (
    SELECT business_id FROM near GROUP BY business_id HAVING count(*) >= 5
), steps AS (
    SELECT * FROM near WHERE business_id IN (FROM cores) AND other_id IN (FROM cores)
), reach(origin, business_id) AS (
    SELECT business_id, business_id FROM steps GROUP BY business_id HAVING business_id = min(other_id)
    UNION
    SELECT origin, other_id FROM reach JOIN steps USING (business_id) WHERE other_id > origin
), placed AS (
    SELECT near.business_id, min(origin) AS district_id
    FROM near LEFT JOIN reach ON reach.business_id = other_id GROUP BY near.business_id
)
SELECT business_id,
       CASE WHEN business_id IN (FROM cores) THEN 'core'
            WHEN district_id IS NULL THEN 'isolated' ELSE 'edge' END AS role,
       district_id, nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM placed
