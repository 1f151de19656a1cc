movie_genres AS (
    SELECT DISTINCT movieid, trim(piece, ' ') AS genre
    FROM (SELECT movieid, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)
