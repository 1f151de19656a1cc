WITH finite AS (SELECT DISTINCT * FROM model_scores WHERE isfinite(prediction)),
scores AS (
    SELECT [own.model_name, rival.model_name] AS model_name, userid, movieid, own.prediction
    FROM finite own JOIN finite rival USING (userid, movieid)
    WHERE own.model_name <> rival.model_name
),
{{truth}},
{{gains}},
gaps AS (
    SELECT a.model_name[1] AS model_a, a.model_name[2] AS model_b, a.ndcg - b.ndcg AS gap
    FROM gains a JOIN gains b ON a.userid = b.userid AND a.model_name = list_reverse(b.model_name)
    WHERE a.judged_rows > 1 AND model_a < model_b
)
SELECT model_a, model_b, count(*) AS user_count, count(*) FILTER (gap > 1e-9) AS wins_a,
       count(*) FILTER (gap < -1e-9) AS wins_b, avg(gap) AS mean_diff,
       stddev_samp(gap) / sqrt(count(*)) AS std_error
FROM gaps GROUP BY model_a, model_b
