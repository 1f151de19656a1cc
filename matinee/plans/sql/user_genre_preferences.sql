WITH {{usable}},
{{movie_genres}},
per_genre AS (
    SELECT userid, genre, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM usable JOIN movie_genres USING (movieid) GROUP BY userid, genre
)
SELECT userid,
       row_number() OVER (
           PARTITION BY userid ORDER BY avg_rating DESC, rating_count DESC, genre
       )::INT AS pos,
       genre, rating_count, avg_rating
FROM per_genre QUALIFY pos <= 3
