SELECT count(*) AS rating_rows,
       (SELECT count(*) FROM movies) AS movie_rows,
       (SELECT count(*) FROM movie_tags) AS tag_rows,
       (SELECT count(*) FROM genome_scores) AS genome_score_rows,
       (SELECT count(*) FROM genome_tags) AS genome_tag_rows,
       count(DISTINCT userid) AS user_count,
       count(DISTINCT movieid) AS rated_movies,
       (SELECT count(*) FROM (
           SELECT userid FROM ratings GROUP BY userid HAVING count(DISTINCT movieid) < 20
       )) AS users_under_20,
       (SELECT count(*) FROM ratings ANTI JOIN movies USING (movieid)) AS orphan_rows,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ratings
