WITH {{scores}},
{{truth}},
{{precision}},
grid AS (FROM models, unnest([1, 3, 5, 10]) cutoffs (k)),
per_user AS (
    SELECT model_name, k, userid, truth_count, count(pos) FILTER (pos <= k) AS found,
           min(pos) FILTER (pos <= k) AS first_hit
    FROM (FROM grid, truth_users) LEFT JOIN (FROM ranked WHERE is_hit) USING (model_name, userid)
    GROUP BY ALL
)
SELECT model_name, k, avg(found / k) AS precision_at_k, avg(found / truth_count) AS recall_at_k,
       avg((found > 0)::INT) AS hit_rate, avg(if(found = 0, 0, 1 / first_hit)) AS reciprocal_rank
FROM grid LEFT JOIN per_user USING (model_name, k) GROUP BY model_name, k
