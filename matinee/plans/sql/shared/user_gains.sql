user_gains AS (
    SELECT model_name, userid, coalesce(judged_rows, 0) AS judged_rows, coalesce(dcg, 0) AS dcg,
           coalesce(idcg, 0) AS idcg, coalesce(ndcg, 0) AS ndcg
    FROM (FROM models, truth_users) LEFT JOIN gains USING (model_name, userid)
)
