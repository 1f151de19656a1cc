WITH categories AS (
    SELECT genres, (row_number() OVER (ORDER BY count(*) DESC, genres) - 1)::INT AS genres_index,
           (count(*) OVER () - 1)::INT AS vector_size
    FROM movies WHERE genres IS NOT NULL GROUP BY genres
)
SELECT movieid, genres_index, vector_size, nullif(genres_index, vector_size) AS hot_position,
       (genres_index < vector_size)::INT AS ones
FROM movies LEFT JOIN categories USING (genres)
