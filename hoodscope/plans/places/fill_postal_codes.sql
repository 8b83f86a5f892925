-- uses: listings, nearby
SELECT business_id, donors.code AS postal_code, donor_id, distance_m
FROM listings
LEFT JOIN (
    SELECT nearby.business_id, donor.code, other_id AS donor_id, round(metres)::INT AS distance_m
    FROM nearby JOIN listings donor ON donor.business_id = other_id
    WHERE trim(donor.postal_code, ' ') <> '' AND distance_m <= 1000
) donors USING (business_id)
WHERE coalesce(trim(listings.postal_code, ' '), '') = ''
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY distance_m, donor_id) = 1
