-- DuckDB counts edits in bytes, so each pair's characters are first replaced by single-byte ones.
-- uses: listings, latest_permits, matches
WITH pairs AS (
    SELECT permit_number, business_id, restaurant_name, name, lower(trim(restaurant_name, ' ')) AS a,
           lower(trim(name, ' ')) AS b, array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
           array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS bytes
    FROM (SELECT * FROM latest_permits ANTI JOIN matches USING (permit_number)) JOIN listings USING (code)
    WHERE state = 'nv' AND a <> '' AND b <> ''
)
SELECT permit_number, business_id, restaurant_name, name,
       levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes))::INT AS edits
FROM pairs WHERE 5 * edits <= greatest(length(a), length(b))
QUALIFY row_number() OVER (PARTITION BY permit_number ORDER BY edits, business_id) = 1
