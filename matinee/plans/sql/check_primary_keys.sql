WITH keys (table_name, userid, movieid, tagid, tag, has_null) AS (
    SELECT 'ratings', userid, movieid, NULL, NULL, userid IS NULL OR movieid IS NULL FROM ratings
    UNION ALL
    SELECT 'movie_tags', userid, movieid, NULL, tag,
           userid IS NULL OR movieid IS NULL OR tag IS NULL
    FROM movie_tags
    UNION ALL SELECT 'movies', NULL, movieid, NULL, NULL, movieid IS NULL FROM movies
    UNION ALL SELECT 'genome_tags', NULL, NULL, tagid, NULL, tagid IS NULL FROM genome_tags
)
SELECT table_name, userid, movieid, tagid, tag, count(*) AS row_count, has_null
FROM keys GROUP BY ALL HAVING count(*) > 1 OR has_null
