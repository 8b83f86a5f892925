-- uses: listings, visits
SELECT city, state, postal_code, visits.* FROM visits JOIN listings USING (business_id)
