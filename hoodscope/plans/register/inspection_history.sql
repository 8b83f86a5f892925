-- uses: inspections
SELECT permit_number, inspected_at, grade, demerits, first_reported, corrected FROM inspections
