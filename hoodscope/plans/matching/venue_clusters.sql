-- uses: latest_permits, matches
WITH RECURSIVE ties AS (
    SELECT permit_number, 'facility ' || facility_id AS tie FROM latest_permits
    UNION
    SELECT permit_number, 'listing ' || business_id FROM matches WHERE same_street
), reach(permit_number, other) AS (
    SELECT permit_number, permit_number FROM latest_permits
    UNION
    SELECT reach.permit_number, b.permit_number
    FROM reach JOIN ties a ON a.permit_number = reach.other JOIN ties b ON a.tie = b.tie
), venues AS (
    SELECT permit_number, min(other) AS venue_id FROM reach GROUP BY permit_number
)
SELECT *, count(*) FILTER (member_type = 'permit') OVER venue AS permits,
       count(*) FILTER (member_type = 'listing') OVER venue AS listings
FROM (
    SELECT 'permit' AS member_type, permit_number AS member_id, venue_id FROM venues
    UNION
    SELECT 'listing', business_id, venue_id FROM matches JOIN venues USING (permit_number) WHERE same_street
) WINDOW venue AS (PARTITION BY venue_id)
