judged AS (
    SELECT model_name, userid, movieid, rating,
           row_number() OVER (list ORDER BY prediction DESC NULLS LAST, movieid) AS pos,
           row_number() OVER (list ORDER BY rating DESC, movieid) AS ideal_pos,
           (pow(2, rating) - 1) / log2(pos + 1) AS gain,
           (pow(2, rating) - 1) / log2(ideal_pos + 1) AS ideal_gain
    FROM scores JOIN truth USING (userid, movieid) WHERE isfinite(rating)
    WINDOW list AS (PARTITION BY model_name, userid)
),
gains AS (
    SELECT model_name, userid, count(*) AS judged_rows, sum(gain) FILTER (pos <= 3) AS dcg,
           sum(ideal_gain) FILTER (ideal_pos <= 3) AS idcg,
           CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END AS ndcg
    FROM judged GROUP BY model_name, userid
)
