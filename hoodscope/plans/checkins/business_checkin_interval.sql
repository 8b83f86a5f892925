-- uses: visits
SELECT business_id, count(*) AS checkins, min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin,
       avg(gap_seconds) / 3600 AS avg_gap_hours, max(gap_seconds) / 3600 AS max_gap_hours
FROM visits GROUP BY ALL
