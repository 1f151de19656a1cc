WITH {{reports}}
SELECT userid,
       row_number() OVER (PARTITION BY userid ORDER BY avg_rating DESC, movieid)::INT AS pos,
       movieid, avg_rating
FROM (FROM (SELECT DISTINCT userid FROM ratings), rated WHERE rating_count >= 100)
ANTI JOIN ratings USING (userid, movieid)
QUALIFY pos <= 10
