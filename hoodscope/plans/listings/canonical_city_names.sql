WITH spelled AS (
    SELECT DISTINCT business_id, city, nullif(lower(trim(city, ' ')), '') AS spelling,
           nullif(lower(trim(state, ' ')), '') AS state,
           nullif(regexp_replace(lower(trim(postal_code, ' ')), '-[0-9]{4}$', ''), '') AS code
    FROM business
), winners AS (
    SELECT state, code, spelling AS commonest FROM spelled WHERE spelling IS NOT NULL GROUP BY state, code, spelling
    QUALIFY row_number() OVER (PARTITION BY state, code ORDER BY count(*) DESC, spelling) = 1
)
SELECT business_id, city, coalesce(commonest, spelling) AS canonical_city,
       canonical_city IS DISTINCT FROM spelling AS changed
FROM spelled LEFT JOIN winners USING (state, code)
