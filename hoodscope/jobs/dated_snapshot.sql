SELECT snapshot_date, count(permit_number) > 0 AS stored, count(permit_number) AS permits,
       count(current_grade) AS graded, coalesce(sum(current_demerits), 0)::BIGINT AS total_demerits
FROM (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM restaurant_snapshot
) LEFT JOIN (SELECT DISTINCT * FROM restaurant_snapshot) USING (snapshot_date)
GROUP BY snapshot_date
