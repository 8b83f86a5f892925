SELECT DISTINCT *, (DATE '2019-06-06' - snapshot_date)::INT AS age_days
FROM restaurant_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM restaurant_snapshot WHERE snapshot_date <= DATE '2019-06-06')
