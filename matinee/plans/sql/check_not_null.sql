WITH counts AS (
    UNPIVOT (SELECT 'ratings' AS t, count(*) - count(COLUMNS(*)) FROM ratings) ON * EXCLUDE (t)
    UNION ALL
    UNPIVOT (SELECT 'movies' AS t, count(*) - count(COLUMNS(*)) FROM movies) ON * EXCLUDE (t)
    UNION ALL
    UNPIVOT (SELECT 'movie_tags' AS t, count(*) - count(COLUMNS(*)) FROM movie_tags)
    ON * EXCLUDE (t)
    UNION ALL
    UNPIVOT (SELECT 'genome_scores' AS t, count(*) - count(COLUMNS(*)) FROM genome_scores)
    ON * EXCLUDE (t)
    UNION ALL
    UNPIVOT (SELECT 'genome_tags' AS t, count(*) - count(COLUMNS(*)) FROM genome_tags)
    ON * EXCLUDE (t)
)
SELECT t AS table_name, name AS column_name, value AS null_count,
       t || '.' || name IN (
           'ratings.userid', 'ratings.movieid', 'movie_tags.userid', 'movie_tags.movieid',
           'movie_tags.tag', 'movies.movieid', 'genome_tags.tagid'
       ) AS required,
       NOT required OR value = 0 AS passed
FROM counts
