-- uses: visits
SELECT business_id, min(checkin_time) AS spell_start, max(checkin_time) AS spell_end, count(*) AS checkins
FROM (SELECT *, count(*) FILTER (gap_seconds > 1800) OVER (PARTITION BY business_id ORDER BY seq) AS spell FROM visits)
GROUP BY business_id, spell HAVING count(*) >= 3
