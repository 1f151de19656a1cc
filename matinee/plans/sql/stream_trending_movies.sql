WITH {{given}},
windows AS (
    SELECT event_day - back::INT AS window_start, movieid, count(*) AS event_count,
           avg(rating) AS avg_rating
    FROM (FROM given SEMI JOIN movies USING (movieid)), range(7) days (back) GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY event_count DESC, movieid)::INT AS pos,
       movieid, event_count, avg_rating
FROM windows QUALIFY pos <= 10
