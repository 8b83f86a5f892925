WITH permits AS (
    SELECT DISTINCT * FROM restaurant_snapshot
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM restaurant_snapshot)
), searches(search) AS (
    VALUES ('cafe zumbrela'), ('Quorvane GRAND terminal'), ('taquería plaza'), ('sushi, bar & patio')
), words AS (
    SELECT text, len(parts) AS n_words, unnest(parts) AS word
    FROM (SELECT text, regexp_replace(strip_accents(lower(text)), '[''’]', '', 'g') AS plain,
                 list_distinct(regexp_extract_all(plain, '[\p{L}\p{Nd}]+')) AS parts
          FROM (SELECT search_text AS text FROM permits UNION SELECT search FROM searches))
), postings AS (
    SELECT *, ln(1 + (SELECT count(*) FROM permits) / count(*) OVER (PARTITION BY word)) AS weight
    FROM permits JOIN words ON text = search_text
), scored AS (
    SELECT search, postings.n_words, permit_number, sum(weight) AS score, restaurant_name, address, current_grade,
           current_demerits
    FROM searches JOIN words ON text = search JOIN postings USING (word)
    GROUP BY ALL
)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, n_words, permit_number)::INT AS rank,
       * EXCLUDE (search, n_words)
FROM scored
QUALIFY rank <= 20
