WITH {{training}},
{{truth}},
user_means AS (SELECT userid, avg(rating) AS by_user FROM training GROUP BY userid),
movie_means AS (SELECT movieid, avg(rating) AS by_movie FROM training GROUP BY movieid),
genre_means AS (
    SELECT genres, avg(rating) AS by_genres
    FROM training JOIN movies USING (movieid) GROUP BY genres
),
tested AS (
    FROM truth LEFT JOIN user_means USING (userid) LEFT JOIN movie_means USING (movieid)
    LEFT JOIN movies USING (movieid) LEFT JOIN genre_means USING (genres)
    WHERE isfinite(rating)
),
misses AS (
    SELECT baseline, coalesce(
        CASE baseline WHEN 'user' THEN by_user WHEN 'movie' THEN by_movie
                      WHEN 'genres' THEN by_genres END,
        (SELECT avg(rating) FROM training)
    ) - rating AS miss
    FROM unnest(['global', 'user', 'movie', 'genres']) names (baseline) LEFT JOIN tested ON true
)
SELECT baseline, (SELECT count(*) FROM tested) AS pair_count, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM misses GROUP BY baseline
