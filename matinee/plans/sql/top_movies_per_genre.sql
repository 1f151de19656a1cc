WITH {{reports}},
{{movie_genres}}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movieid)::INT AS pos,
       movieid, title, avg_rating, rating_count
FROM rated JOIN movie_genres USING (movieid)
WHERE rating_count >= 100 QUALIFY pos <= 10
