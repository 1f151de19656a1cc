SELECT try_cast(regexp_extract(title, '\(([0-9]{4})\) *\z', 1) AS INT) AS release_year,
       count(DISTINCT movieid) AS movie_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM movies LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movieid)
GROUP BY release_year
