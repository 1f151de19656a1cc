WITH {{usable}},
activity AS (
    SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS active_days,
           count(DISTINCT tagged) AS tagged_movies
    FROM (
        SELECT userid, ts, NULL AS tagged FROM ratings
        UNION ALL SELECT userid, ts, movieid FROM movie_tags
    )
    GROUP BY userid
)
SELECT userid, count(rating) AS rating_count, avg(rating) AS avg_rating,
       stddev_samp(rating) AS std_rating, tagged_movies, first_ts, last_ts, active_days
FROM activity LEFT JOIN usable USING (userid) GROUP BY ALL
