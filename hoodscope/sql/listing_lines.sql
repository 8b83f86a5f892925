-- Every non-blank line of the listing deliveries, with its status and, where that is ok, its listing.
-- uses: json_values
SELECT file_name, line_no, load_date, coalesce(status, 'malformed') AS status,
       v['business_id'] AS business_id, v['name'] AS name, v['address'] AS address, v['city'] AS city,
       v['state'] AS state, v['postal_code'] AS postal_code, v['latitude']::DOUBLE AS latitude,
       v['longitude']::DOUBLE AS longitude, v['stars']::DOUBLE AS stars, v['review_count']::BIGINT AS review_count,
       v['categories'] AS categories
FROM business_json
LEFT JOIN (
    SELECT file_name, line_no,
           CASE WHEN count(value) FILTER (field_name = 'business_id') = 0 THEN 'no_id'
                WHEN bool_or(field_name IN ('latitude', 'longitude', 'stars')
                                AND json_type NOT IN ('null', 'integer', 'float')
                             OR field_name = 'review_count' AND json_type <> 'null'
                                AND (json_type <> 'integer' OR try_cast(value AS BIGINT) IS NULL)) THEN 'bad_type'
                ELSE 'ok' END AS status,
           if(status = 'ok',
              map_from_entries(list({'k': field_name, 'v': value}) FILTER (field_name IS NOT NULL)), NULL) AS v
    FROM json_values WHERE source = 'business' GROUP BY file_name, line_no
) USING (file_name, line_no)
WHERE regexp_matches(line, '\S')
