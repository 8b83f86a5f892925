-- uses: latest_permits, matches
WITH RECURSIVE measured AS (
    SELECT m.name, m.code, business_id, permit_number, stars, m.current_grade,
           CASE WHEN is_located AND abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
                     AND (p.latitude <> 0 OR p.longitude <> 0)
                THEN round(2 * 6371000 * asin(least(1, sqrt(
                    pow(sin(radians(p.latitude - m.latitude) / 2), 2)
                    + cos(radians(m.latitude)) * cos(radians(p.latitude))
                      * pow(sin(radians(p.longitude - m.longitude) / 2), 2)
                ))))::INT END AS distance_m
    FROM matches m JOIN latest_permits p USING (permit_number) WHERE m.grade IS NOT NULL
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY name, code ORDER BY distance_m NULLS LAST, business_id, permit_number)
               AS turn
    FROM measured
), walk(name, code, turn, accepted, used_listings, used_permits) AS (
    SELECT name, code, turn, true, [business_id], [permit_number] FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.name, c.code, c.turn,
           NOT (list_contains(used_listings, business_id) OR list_contains(used_permits, permit_number)) AS is_free,
           if(is_free, list_append(used_listings, business_id), used_listings),
           if(is_free, list_append(used_permits, permit_number), used_permits)
    FROM walk JOIN candidates c ON c.name = walk.name AND c.code = walk.code AND c.turn = walk.turn + 1
)
SELECT business_id, permit_number, distance_m, stars, current_grade
FROM candidates JOIN walk USING (name, code, turn) WHERE accepted
