-- uses: profiles
SELECT state, city, metric,
       row_number() OVER (PARTITION BY state, city, metric
                          ORDER BY round(metric_value, 9) DESC, postal_code NULLS LAST)::INT
           AS rank,
       postal_code, metric_value
FROM (
    SELECT state, city, postal_code, unnest(['bars', 'restaurants', 'salons', 'avg_stars']) AS metric,
           unnest([bars, restaurants, salons, avg_stars]) AS metric_value
    FROM profiles WHERE businesses >= 5
) WHERE metric_value IS NOT NULL QUALIFY rank <= 5
