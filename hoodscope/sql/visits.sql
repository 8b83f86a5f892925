-- Every check-in that names a business, with the one before it.
-- uses: checkin_tokens
SELECT business_id, row_number() OVER series AS seq, checkin_time, lag(checkin_time) OVER series AS previous_time,
       date_diff('second', lag(checkin_time) OVER series, checkin_time) AS gap_seconds
FROM checkin_tokens
WHERE business_id IS NOT NULL AND checkin_time IS NOT NULL
WINDOW series AS (PARTITION BY business_id ORDER BY checkin_time)
