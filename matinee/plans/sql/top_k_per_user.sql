WITH {{scores}}
SELECT model_name, userid,
       row_number() OVER (
           PARTITION BY model_name, userid ORDER BY prediction DESC NULLS LAST, movieid
       )::INT AS pos,
       movieid, prediction
FROM scores QUALIFY pos <= 3
