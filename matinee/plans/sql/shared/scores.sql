scores AS (
    SELECT DISTINCT model_name, userid, movieid,
           CASE WHEN NOT isnan(prediction) THEN prediction END AS prediction
    FROM model_scores
),
models AS (SELECT DISTINCT model_name FROM model_scores)
