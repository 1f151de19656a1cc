WITH {{scores}},
{{truth}},
{{scored}}
SELECT model_name, round_even(prediction * 2, 0) / 2 AS predicted_stars, count(*) AS pair_count,
       avg(prediction) AS avg_prediction, avg(rating) AS avg_rating
FROM scored GROUP BY model_name, predicted_stars
