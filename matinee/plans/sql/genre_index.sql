SELECT genres, count(*) AS movie_count,
       (row_number() OVER (ORDER BY count(*) DESC, genres) - 1)::INT AS genres_index
FROM movies WHERE genres IS NOT NULL GROUP BY genres
