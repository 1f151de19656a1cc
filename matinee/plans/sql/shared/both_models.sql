both_models AS (
    SELECT DISTINCT userid, movieid, a.prediction AS collab, b.prediction AS content
    FROM model_scores a JOIN model_scores b USING (userid, movieid)
    WHERE a.model_name = 'collab' AND b.model_name = 'content'
)
