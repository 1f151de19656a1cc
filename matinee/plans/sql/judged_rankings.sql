WITH {{scores}},
{{truth}},
{{gains}}
SELECT model_name, userid, movieid, rating, pos, ideal_pos, gain, ideal_gain FROM judged
