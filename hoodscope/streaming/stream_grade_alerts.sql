SELECT permit_number, snapshot_date, lag(snapshot_date) OVER by_night AS old_date,
       lag(new_grade) OVER by_night AS old_grade, new_grade, restaurant_name, zip_code, current_demerits
FROM (SELECT DISTINCT *, upper(trim(current_grade, ' ')) AS new_grade FROM restaurant_snapshot)
WHERE new_grade IN ('A', 'B', 'C', 'X')
WINDOW by_night AS (PARTITION BY permit_number ORDER BY snapshot_date)
QUALIFY new_grade > old_grade
