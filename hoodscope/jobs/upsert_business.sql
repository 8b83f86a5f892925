-- uses: newest_listings
SELECT * EXCLUDE (load_date),
       CASE WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'inserted'
            WHEN business_id IN (
                SELECT business_id
                FROM (SELECT * EXCLUDE (load_date) FROM newest_listings EXCEPT SELECT * FROM business)
            ) THEN 'updated'
            ELSE 'unchanged' END AS action,
       load_date
FROM newest_listings
