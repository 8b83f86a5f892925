-- Each business once, with its neighborhood in lower case, its set of categories and its kinds of amenity.
SELECT * REPLACE (lower(city) AS city, lower(state) AS state, lower(postal_code) AS postal_code),
       list_contains(category_set, 'bars') AS is_bar,
       list_contains(category_set, 'restaurants') AS is_restaurant,
       len([c FOR c IN category_set IF ends_with(c, 'salons')]) > 0 AS is_salon,
       regexp_replace(lower(trim(postal_code, ' ')), '-[0-9]{4}$', '') AS code,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false)
           AS is_located
FROM (
    SELECT *,
           coalesce(list_distinct([trim(c, ' ') FOR c IN string_split(lower(categories), ',')
                                   IF trim(c, ' ') <> '']), [])
               AS category_set
    FROM (SELECT DISTINCT * FROM business)
)
