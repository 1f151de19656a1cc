WITH {{both_models}},
models (model_name) AS (VALUES ('collab'), ('hybrid')),
scores AS (
    SELECT DISTINCT model_name, userid, movieid, prediction FROM model_scores
    WHERE model_name = 'collab' AND isfinite(prediction)
    UNION ALL
    SELECT 'hybrid', userid, movieid, (collab + content) / 2 FROM both_models
    WHERE isfinite(collab) AND isfinite(content)
),
{{truth}},
{{precision}},
{{gains}},
{{user_gains}}
SELECT model_name, count(userid) AS user_count, avg(ap) AS mean_ap,
       avg(ap_standard) AS mean_ap_standard, avg(ndcg) AS mean_ndcg
FROM models
LEFT JOIN (FROM user_precision JOIN user_gains USING (model_name, userid)) USING (model_name)
GROUP BY model_name
