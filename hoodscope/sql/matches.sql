-- Every pair of in-state listing and permit with the same name and postal code.
-- uses: listings, latest_permits
SELECT l.* REPLACE (lower(l.name) AS name), p.permit_number, p.current_grade, p.grade, p.current_demerits,
       p.date_current, p.snapshot_date,
       nullif(trim(regexp_replace(replace(lower(split_part(l.address, ',', 1)), '.', ''), ' +', ' ', 'g'), ' '), '')
           = trim(regexp_replace(replace(lower(split_part(p.address, ',', 1)), '.', ''), ' +', ' ', 'g'), ' ')
           AS same_street
FROM listings l JOIN latest_permits p ON lower(l.name) = lower(p.restaurant_name) AND l.code = p.code
WHERE l.state = 'nv'
