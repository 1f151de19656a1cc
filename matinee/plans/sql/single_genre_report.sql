WITH {{movie_genres}}
SELECT genre, count(DISTINCT movieid) AS movie_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM movie_genres LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movieid)
GROUP BY genre
