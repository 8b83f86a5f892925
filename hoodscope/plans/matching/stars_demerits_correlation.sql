-- uses: matches
SELECT scope, city, pairs, if(is_defined, if(abs(r) < 1e-9, 0, r), NULL) AS correlation,
       if(is_defined, if(abs(slope) < 1e-9, 0, slope), NULL) AS demerits_per_star
FROM (
    SELECT if(grouping(city) = 0, 'city', 'all') AS scope, city, count(*) AS pairs,
           corr(current_demerits, stars) AS r, regr_slope(current_demerits, stars) AS slope,
           count(*) >= 3 AND min(stars) < max(stars) AND min(current_demerits) < max(current_demerits) AS is_defined
    FROM matches WHERE grade IS NOT NULL AND current_demerits IS NOT NULL AND stars IS NOT NULL
    GROUP BY ROLLUP (city)
) WHERE pairs > 0
