WITH {{scores}},
{{truth}},
{{gains}},
sums AS (
    SELECT model_name, userid, sum(rating / [1, 1, log2(3)][pos]) AS linear_dcg,
           sum(rating / [1, 1, log2(3)][ideal_pos]) AS ideal
    FROM judged GROUP BY model_name, userid
)
SELECT model_name, userid, linear_dcg, if(ideal = 0, 0, linear_dcg / ideal) AS linear_ndcg FROM sums
