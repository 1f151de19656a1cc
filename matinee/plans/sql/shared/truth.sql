truth AS (SELECT DISTINCT * FROM holdout_ratings),
truth_users AS (SELECT userid, count(*) AS truth_count FROM truth GROUP BY userid)
