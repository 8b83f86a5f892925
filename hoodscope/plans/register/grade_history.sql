-- uses: nights
SELECT permit_number, min(snapshot_date) AS valid_from, last(night_after ORDER BY snapshot_date) AS valid_to,
       row_number() OVER (PARTITION BY permit_number ORDER BY min(snapshot_date))::INT AS version,
       current_grade, current_demerits, record_status
FROM (
    SELECT *, night_no - row_number() OVER (
        PARTITION BY permit_number, current_grade, current_demerits, record_status ORDER BY night_no
    ) AS run
    FROM (SELECT DISTINCT * FROM restaurant_snapshot) JOIN nights USING (snapshot_date)
)
GROUP BY permit_number, current_grade, current_demerits, record_status, run
