WITH {{training}},
matrix AS (FROM training),
{{cosines}},
means AS (SELECT movieid, avg(rating) AS mean FROM training GROUP BY movieid),
pairs AS (SELECT DISTINCT userid, movieid, mean FROM holdout_ratings JOIN means USING (movieid)),
evidence AS (
    SELECT p.userid, p.movieid, similarity, t.rating - m.mean AS deviation
    FROM pairs p
    JOIN cosines c ON c.movieid = p.movieid AND pos <= 20 AND similarity > 0
    JOIN training t ON t.userid = p.userid AND t.movieid = c.similar_movieid
    JOIN means m ON m.movieid = c.similar_movieid
)
SELECT userid, movieid, count(similarity)::INT AS neighbours_used,
       mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS prediction
FROM pairs LEFT JOIN evidence USING (userid, movieid) GROUP BY userid, movieid, mean
