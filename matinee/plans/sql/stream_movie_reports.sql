WITH {{winners}}
SELECT movieid, title, count(*) AS rating_count, avg(rating) AS avg_rating
FROM winners JOIN movies USING (movieid)
WHERE NOT withdrawn AND isfinite(rating) GROUP BY movieid, title
