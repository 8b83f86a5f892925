-- Every pair of located listings within 1,100 metres, each listing also with itself.
-- uses: listings
SELECT a.business_id, b.business_id AS other_id,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS metres
FROM listings a JOIN listings b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE a.is_located AND b.is_located AND metres <= 1100
