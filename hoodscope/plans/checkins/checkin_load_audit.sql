-- uses: checkin_tokens
SELECT load_date, row_count, orphan_rows, count(checkin_time) AS checkins,
       count(first_sent) - count(checkin_time) AS bad_tokens,
       count(*) FILTER (load_date - checkin_time::DATE > 7) AS late_checkins,
       count(checkin_time) FILTER (business_id IS NOT NULL AND first_sent < load_date) AS resent_checkins
FROM (
    SELECT load_date, count(*) AS row_count,
           count(*) FILTER (business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business)) AS orphan_rows
    FROM checkin GROUP BY load_date
)
LEFT JOIN (
    SELECT *, min(load_date) OVER (PARTITION BY business_id, checkin_time) AS first_sent FROM checkin_tokens
) USING (load_date)
GROUP BY ALL
