-- uses: inspections, latest_permits
SELECT permit_number, restaurant_name, zip_code, count(*) AS streak, min(inspected_at) AS low_since,
       arg_max(low.grade, inspected_at) AS grade
FROM inspections low JOIN latest_permits USING (permit_number)
WHERE low.grade IN ('B', 'C', 'X') AND NOT EXISTS (
    SELECT 1 FROM inspections later
    WHERE later.permit_number = low.permit_number AND later.inspected_at > low.inspected_at AND later.grade = 'A'
)
GROUP BY ALL HAVING count(*) >= 2
