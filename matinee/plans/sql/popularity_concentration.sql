WITH totals AS (
    SELECT count(rating) AS n, sum(rating) AS total,
           (row_number() OVER (ORDER BY count(rating) DESC, movieid) - 1) * 10 // count(*) OVER ()
               AS tenth
    FROM movies LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movieid) GROUP BY movieid
)
SELECT tenth::INT + 1 AS decile, count(*) AS movie_count, sum(n)::BIGINT AS rating_count,
       sum(total) / sum(n) AS avg_rating, sum(n) / nullif(sum(sum(n)) OVER (), 0) AS share
FROM totals GROUP BY tenth
