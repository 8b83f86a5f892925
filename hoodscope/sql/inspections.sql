-- Each inspection once, from the current and previous results of all nights.
SELECT permit_number, inspected_at, grade, demerits, min(snapshot_date) OVER inspection AS first_reported,
       count(DISTINCT {'g': grade, 'd': demerits}) FILTER (is_current) OVER inspection > 1 AS corrected
FROM (
    SELECT permit_number, snapshot_date, date_current AS inspected_at, upper(trim(current_grade, ' ')) AS grade,
           current_demerits AS demerits, true AS is_current
    FROM restaurant_snapshot
    UNION ALL
    SELECT permit_number, snapshot_date, date_previous, upper(trim(previous_grade, ' ')), NULL, false
    FROM restaurant_snapshot
)
WHERE inspected_at IS NOT NULL
WINDOW inspection AS (PARTITION BY permit_number, inspected_at)
QUALIFY row_number() OVER (PARTITION BY permit_number, inspected_at ORDER BY is_current DESC, snapshot_date DESC) = 1
