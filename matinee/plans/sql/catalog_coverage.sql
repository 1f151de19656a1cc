WITH {{scores}},
{{usable}},
entries AS (
    FROM scores SEMI JOIN movies USING (movieid) WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, userid ORDER BY prediction DESC, movieid
    ) <= 3
),
measured AS (
    SELECT model_name, movieid, count(*) OVER (PARTITION BY model_name, movieid) AS slots,
           (SELECT count(*) FROM usable WHERE usable.movieid = entries.movieid) AS popularity
    FROM entries
)
SELECT model_name, count(movieid) AS slot_count, count(DISTINCT movieid) AS movie_count,
       movie_count / (SELECT nullif(count(*), 0) FROM movies) AS coverage,
       avg(popularity) AS avg_popularity, max(slots) / slot_count AS top_movie_share
FROM models LEFT JOIN measured USING (model_name) GROUP BY model_name
