WITH {{both_models}},
models AS (SELECT unnest([0, 0.25, 0.5, 0.75, 1])::DOUBLE AS model_name),
scores AS (
    SELECT model_name, userid, movieid,
           model_name * collab + (1 - model_name) * content AS prediction
    FROM both_models, models WHERE isfinite(collab) AND isfinite(content)
),
{{truth}},
{{scored}},
{{gains}},
errors AS (
    SELECT model_name, count(miss) AS pair_count, sqrt(avg(miss * miss)) AS rmse
    FROM models LEFT JOIN scored USING (model_name) GROUP BY model_name
)
SELECT model_name AS weight, pair_count, rmse,
       (SELECT avg(ndcg) FROM gains WHERE gains.model_name = errors.model_name) AS mean_ndcg,
       pair_count > 0 AND row_number() OVER (ORDER BY rmse, model_name) = 1 AS is_best
FROM errors
