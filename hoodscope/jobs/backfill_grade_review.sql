SELECT snapshot_date, current_grade, count(*) AS row_count, avg(stars) AS avg_stars,
       avg(current_demerits) AS avg_demerits
FROM business JOIN restaurant_snapshot ON lower(name) = lower(restaurant_name) AND postal_code = zip_code
WHERE lower(state) = 'nv' AND current_grade IS NOT NULL GROUP BY ALL
