WITH {{scores}},
{{truth}},
{{gains}},
{{user_gains}}
SELECT model_name, userid, dcg, idcg, ndcg FROM user_gains
