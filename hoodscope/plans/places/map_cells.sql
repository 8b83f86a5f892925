-- uses: listings
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
       floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS businesses, count(*) FILTER (is_bar) AS bars,
       count(*) FILTER (is_restaurant) AS restaurants, count(*) FILTER (is_salon) AS salons, avg(stars) AS avg_stars
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM listings WHERE is_located) GROUP BY ALL
