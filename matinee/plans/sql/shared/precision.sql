ranked AS (
    SELECT model_name, userid, movieid, truth.userid IS NOT NULL AS is_hit,
           row_number() OVER list AS pos, count(truth.userid) OVER list AS hits
    FROM scores LEFT JOIN truth USING (userid, movieid)
    WINDOW list AS (PARTITION BY model_name, userid ORDER BY prediction DESC NULLS LAST, movieid)
),
user_precision AS (
    SELECT model_name, userid, truth_count, count(pos) AS hits,
           coalesce(sum(hit.hits / pos), 0) / truth_count / truth_count AS ap,
           coalesce(sum(hit.hits / pos), 0) / truth_count AS ap_standard
    FROM (FROM models, truth_users)
    LEFT JOIN (FROM ranked WHERE is_hit) hit USING (model_name, userid)
    GROUP BY model_name, userid, truth_count
)
