-- uses: nights
WITH copies AS (
    SELECT permit_number, current_grade, nights.*, to_json(r) AS fields
    FROM (SELECT DISTINCT * FROM restaurant_snapshot) r JOIN nights USING (snapshot_date)
)
SELECT coalesce(new.snapshot_date, old.night_after) AS snapshot_date,
       coalesce(new.permit_number, old.permit_number) AS permit_number,
       coalesce(old.snapshot_date, new.night_before) AS previous_date,
       CASE WHEN old.fields IS NULL THEN 'added' WHEN new.fields IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
           [c FOR c IN json_keys(new.fields)[2:20] IF (new.fields ->> c) IS DISTINCT FROM (old.fields ->> c)], ','
       ) END AS changed_columns,
       old.current_grade AS old_grade, new.current_grade AS new_grade
FROM (SELECT * FROM copies WHERE night_after IS NOT NULL) old
FULL JOIN (SELECT * FROM copies WHERE night_before IS NOT NULL) new
    ON old.permit_number = new.permit_number AND old.night_after = new.snapshot_date
WHERE change_type <> 'changed' OR changed_columns <> ''
