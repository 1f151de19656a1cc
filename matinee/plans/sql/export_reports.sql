WITH {{reports}},
records (report, measure, movieid, label, avg_rating, total) AS (
    SELECT 'q1', genre_count, NULL, genres, NULL, genre_count FROM q1
    UNION ALL SELECT 'q2', avg_rating, movieid, title, avg_rating, NULL FROM rated
    UNION ALL SELECT 'q3', rating_count, movieid, title, NULL, rating_count FROM rated
    UNION ALL SELECT 'q4', avg_rating, NULL, genres, avg_rating, NULL FROM q4
    UNION ALL SELECT 'q5', avg_rating, movieid, title, avg_rating, rating_count FROM q5
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY measure DESC NULLS LAST, movieid, label NULLS LAST
       ) AS pos,
       movieid, label, avg_rating, total
FROM records
