WITH {{given}},
{{scores}}
SELECT model_name, event_day, count(*) AS event_count,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae
FROM given JOIN scores USING (userid, movieid)
WHERE isfinite(prediction) GROUP BY model_name, event_day
