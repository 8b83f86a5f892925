-- uses: matches
SELECT business_id, permit_number, city, state, name, postal_code, longitude, latitude, stars, review_count, address,
       current_grade, current_demerits
FROM matches WHERE current_grade IS NOT NULL AND same_street
