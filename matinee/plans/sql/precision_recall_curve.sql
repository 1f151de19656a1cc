WITH {{scores}},
{{truth}},
{{precision}}
SELECT model_name, userid, pos, movieid, is_hit, hits, hits / pos AS precision_at,
       hits / truth_count AS recall_at, is_hit::INT / truth_count AS recall_step
FROM ranked JOIN truth_users USING (userid)
