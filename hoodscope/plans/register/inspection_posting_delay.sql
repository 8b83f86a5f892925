-- uses: inspections
SELECT first_reported AS snapshot_date, count(delay) AS results, count(*) FILTER (delay > 2) AS late_results,
       avg(delay) AS avg_delay_days, max(delay)::INT AS max_delay_days, count(*) - count(delay) AS newcomer_results
FROM (SELECT *, if(first_reported > first_seen, first_reported - inspected_at::DATE, NULL) AS delay
      FROM inspections
      JOIN (SELECT permit_number, min(snapshot_date) AS first_seen FROM restaurant_snapshot GROUP BY ALL)
      USING (permit_number))
WHERE first_reported > (SELECT min(snapshot_date) FROM restaurant_snapshot)
GROUP BY ALL
