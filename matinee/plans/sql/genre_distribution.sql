WITH {{reports}}
SELECT genres, genre_count FROM q1
