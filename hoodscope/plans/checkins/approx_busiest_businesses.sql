-- uses: listed_visits
SELECT state, city, row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, business_id)::INT AS rank,
       business_id, count(*) AS checkins, (sum(count(*)) OVER (PARTITION BY state, city))::BIGINT AS total_checkins
FROM listed_visits GROUP BY state, city, business_id QUALIFY rank <= 3
