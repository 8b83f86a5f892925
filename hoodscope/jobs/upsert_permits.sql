SELECT * EXCLUDE (snapshot_date), min(snapshot_date) OVER permit AS first_seen, snapshot_date AS last_seen,
       count(*) OVER permit AS nights_seen, snapshot_date = max(snapshot_date) OVER () AS active
FROM (SELECT DISTINCT * FROM restaurant_snapshot)
WINDOW permit AS (PARTITION BY permit_number)
QUALIFY snapshot_date = max(snapshot_date) OVER permit
