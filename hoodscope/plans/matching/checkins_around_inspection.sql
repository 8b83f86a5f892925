-- uses: visits, matches
SELECT business_id, permit_number, grade, date_current AS inspected_at,
       count(*) FILTER (checkin_time >= date_current - INTERVAL 30 DAY AND checkin_time < date_current)
           AS checkins_before,
       count(*) FILTER (checkin_time >= date_current AND checkin_time < date_current + INTERVAL 30 DAY)
           AS checkins_after,
       date_current + INTERVAL 30 DAY <= snapshot_date AS complete
FROM matches LEFT JOIN visits USING (business_id)
WHERE grade IS NOT NULL AND date_current IS NOT NULL GROUP BY ALL
