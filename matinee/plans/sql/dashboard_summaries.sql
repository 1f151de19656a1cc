WITH {{reports}},
summarised (source, name) AS (
    VALUES ('q1', 'count'), ('q2', 'movieid'), ('q2', 'avg_rating'), ('q3', 'movieid'),
           ('q3', 'rating_count'), ('q4', 'avg_rating'), ('q5', 'movieid'), ('q5', 'avg_rating'),
           ('q5', 'rating_count')
),
numbers (source, name, value) AS (
    SELECT 'q1', 'count', genre_count::DOUBLE FROM q1
    UNION ALL SELECT 'q2', 'movieid', movieid FROM rated
    UNION ALL SELECT 'q2', 'avg_rating', avg_rating FROM rated
    UNION ALL SELECT 'q3', 'movieid', movieid FROM rated
    UNION ALL SELECT 'q3', 'rating_count', rating_count FROM rated
    UNION ALL SELECT 'q4', 'avg_rating', avg_rating FROM q4
    UNION ALL SELECT 'q5', 'movieid', movieid FROM q5
    UNION ALL SELECT 'q5', 'avg_rating', avg_rating FROM q5
    UNION ALL SELECT 'q5', 'rating_count', rating_count FROM q5
),
{{summary}}
SELECT * RENAME (source AS report, name AS column_name) FROM summary
