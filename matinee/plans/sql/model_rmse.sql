WITH {{scores}},
{{truth}},
{{scored}}
SELECT model_name, count(miss) AS pair_count, sqrt(avg(miss * miss)) AS rmse
FROM models LEFT JOIN scored USING (model_name) GROUP BY model_name
