-- DuckDB counts edits in bytes, so each pair's characters are first replaced by single-byte ones.
-- uses: listings, nearby
WITH RECURSIVE pairs AS (
    SELECT nearby.*, lower(trim(l.name, ' ')) AS a, lower(trim(other.name, ' ')) AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
           array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS bytes
    FROM nearby JOIN listings l USING (business_id) JOIN listings other ON other.business_id = other_id
    WHERE metres <= 50 AND a <> '' AND b <> ''
), links AS (
    SELECT business_id, other_id FROM pairs
    WHERE levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes)) <= 1
), reach(business_id, other_id) AS (
    FROM links
    UNION
    SELECT reach.business_id, links.other_id FROM reach JOIN links ON links.business_id = reach.other_id
)
SELECT reach.business_id, first(other_id ORDER BY review_count DESC NULLS LAST, other_id) AS keep_id,
       count(*) AS group_size
FROM reach JOIN listings other ON other.business_id = other_id
GROUP BY reach.business_id HAVING count(*) > 1
