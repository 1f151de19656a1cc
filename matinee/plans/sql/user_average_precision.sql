WITH {{scores}},
{{truth}},
{{precision}}
SELECT model_name, userid, truth_count, hits, ap, ap_standard FROM user_precision
