-- Each permit of the latest night once.
SELECT DISTINCT *, upper(trim(current_grade, ' ')) AS grade,
       regexp_replace(lower(trim(zip_code, ' ')), '-[0-9]{4}$', '') AS code
FROM restaurant_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM restaurant_snapshot)
