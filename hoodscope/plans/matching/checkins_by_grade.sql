-- uses: visits, matches, inspections
SELECT city, grade, count(*) AS checkins, count(DISTINCT business_id) AS businesses
FROM (
    SELECT city, business_id, i.grade
    FROM visits JOIN matches m USING (business_id)
    LEFT JOIN inspections i ON i.permit_number = m.permit_number AND inspected_at <= checkin_time
    QUALIFY row_number() OVER (PARTITION BY business_id, seq ORDER BY inspected_at DESC NULLS LAST, m.permit_number) = 1
) GROUP BY ALL
