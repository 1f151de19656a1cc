listed AS (
    SELECT movieid, title, genres, CASE WHEN isfinite(rating) THEN rating END AS rating
    FROM ratings JOIN movies USING (movieid)
),
rated AS (
    SELECT movieid, title, avg(rating) AS avg_rating, count(rating) AS rating_count
    FROM listed GROUP BY movieid, title
),
q1 AS (SELECT genres, count(*) AS genre_count FROM movies GROUP BY genres),
q4 AS (SELECT genres, avg(rating) AS avg_rating FROM listed GROUP BY genres),
q5 AS (SELECT * FROM rated WHERE rating_count >= 100 ORDER BY avg_rating DESC, movieid LIMIT 10)
