WITH {{given}}
SELECT event_day, genres, count(*) AS event_count, avg(rating) AS avg_rating,
       count(*) FILTER (received_at::DATE > event_day) AS late_count
FROM given JOIN movies USING (movieid) GROUP BY event_day, genres
