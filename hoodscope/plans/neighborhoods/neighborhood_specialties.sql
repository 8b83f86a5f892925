-- uses: listings
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY city, state, postal_code) AS size,
           count(*) OVER (PARTITION BY state) AS state_size
    FROM listings
), shares AS (
    SELECT city, state, postal_code, category, count(*) AS businesses,
           (count(*) / size) / (sum(count(*)) OVER (PARTITION BY state, category) / state_size) AS concentration
    FROM (SELECT *, unnest(category_set) AS category FROM sized)
    GROUP BY city, state, postal_code, category, size, state_size
)
SELECT city, state, postal_code,
       row_number() OVER (PARTITION BY city, state, postal_code ORDER BY round(concentration, 9) DESC, category)::INT
           AS rank,
       category, businesses, concentration
FROM shares WHERE businesses >= 3 QUALIFY rank <= 3
