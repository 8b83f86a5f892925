-- uses: latest_permits
SELECT earlier AS previous_grade, grade AS current_grade, count(*) AS permits,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier) AS share,
       avg(date_current::DATE - date_previous::DATE) AS avg_days
FROM (SELECT *, upper(trim(previous_grade, ' ')) AS earlier FROM latest_permits)
GROUP BY earlier, grade
