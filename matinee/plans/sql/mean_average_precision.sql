WITH {{scores}},
{{truth}},
{{precision}}
SELECT model_name, count(userid) AS user_count, avg(ap) AS mean_ap,
       avg(ap_standard) AS mean_ap_standard
FROM models LEFT JOIN user_precision USING (model_name) GROUP BY model_name
