SELECT snapshot_date, row_number() OVER in_order AS night_no, lag(snapshot_date) OVER in_order AS night_before,
       lead(snapshot_date) OVER in_order AS night_after
FROM (SELECT DISTINCT snapshot_date FROM restaurant_snapshot)
WINDOW in_order AS (ORDER BY snapshot_date)
