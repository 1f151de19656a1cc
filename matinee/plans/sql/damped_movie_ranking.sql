WITH counted AS (FROM ratings SEMI JOIN movies USING (movieid) WHERE isfinite(rating)),
damped AS (
    SELECT movieid, title, count(rating) AS rating_count,
           (coalesce(sum(rating), 0) + 100 * (SELECT avg(rating) FROM counted))
               / (count(rating) + 100) AS damped_rating
    FROM movies LEFT JOIN counted USING (movieid) GROUP BY movieid, title
)
SELECT *, row_number() OVER (ORDER BY round(damped_rating, 9) DESC, movieid) AS pos FROM damped
