-- uses: listings
WITH placed AS (
    SELECT *, nullif(trim(state, ' '), '') AS area_state, unnest([0, 1, 2]) AS level,
           unnest([nullif(code, ''), nullif(trim(city, ' '), ''), '']) AS area
    FROM listings
), fullest AS (
    SELECT area_state, level, area, cell_y, cell_x, avg(latitude) AS north, avg(longitude) AS east
    FROM (SELECT *, floor(latitude * 16) AS cell_y, floor(longitude * 16) AS cell_x FROM placed WHERE is_located)
    GROUP BY area_state, level, area, cell_y, cell_x
    HAVING count(*) > 1
    QUALIFY rank() OVER (PARTITION BY area_state, level, area ORDER BY count(*) DESC) = 1
), centers AS (
    SELECT area_state, level, area, avg(north) AS north, avg(east) AS east, if(level = 2, 10, 1) AS reach
    FROM fullest
    GROUP BY area_state, level, area
    HAVING greatest(max(fullest.north) - min(fullest.north), max(fullest.east) - min(fullest.east)) <= reach
), judged AS (
    SELECT *, abs(latitude) * sign(north) AS signed_latitude, abs(longitude) * sign(east) AS signed_longitude,
           CASE WHEN abs(latitude - north) <= reach AND abs(longitude - east) <= reach THEN 'none'
                WHEN abs(longitude - north) <= reach AND abs(latitude - east) <= reach THEN 'swapped'
                WHEN abs(signed_latitude - north) <= reach AND abs(signed_longitude - east) <= reach THEN 'signed'
                WHEN north IS NOT NULL AND level < 2 THEN 'area_center'
                ELSE 'unchecked' END AS repair
    FROM placed LEFT JOIN centers USING (area_state, level, area)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY north IS NULL, level) = 1
)
SELECT business_id,
       CASE repair WHEN 'swapped' THEN longitude WHEN 'signed' THEN signed_latitude WHEN 'area_center' THEN north
                   ELSE latitude END AS latitude,
       CASE repair WHEN 'swapped' THEN latitude WHEN 'signed' THEN signed_longitude WHEN 'area_center' THEN east
                   ELSE longitude END AS longitude,
       repair
FROM judged
