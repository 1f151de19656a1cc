WITH {{usable}},
{{truth}},
flags AS (
    SELECT userid, movieid, usable.userid IS NOT NULL AS has_pair,
           userid IN (SELECT userid FROM usable) AS has_user,
           movieid IN (SELECT movieid FROM usable) AS has_movie
    FROM truth LEFT JOIN usable USING (userid, movieid)
),
pairs AS (
    SELECT userid, movieid,
           CASE WHEN has_pair THEN 'leaked'
                WHEN NOT has_user AND NOT has_movie THEN 'cold_both'
                WHEN NOT has_user THEN 'cold_user'
                WHEN NOT has_movie THEN 'cold_movie' ELSE 'warm' END AS status
    FROM flags
)
SELECT status, count(userid) AS pair_count, count(DISTINCT userid) AS user_count,
       count(DISTINCT movieid) AS movie_count,
       count(userid) / (SELECT nullif(count(*), 0) FROM truth) AS share
FROM unnest(['leaked', 'cold_both', 'cold_user', 'cold_movie', 'warm']) names (status)
LEFT JOIN pairs USING (status) GROUP BY status
