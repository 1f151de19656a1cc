WITH {{scores}},
{{truth}},
{{scored}},
{{usable}},
histories (model_name, side, miss, history) AS (
    SELECT model_name, 'user', miss, (SELECT count(*) FROM usable u WHERE u.userid = s.userid)
    FROM scored s
    UNION ALL
    SELECT model_name, 'movie', miss, (SELECT count(*) FROM usable u WHERE u.movieid = s.movieid)
    FROM scored s
)
SELECT model_name, side,
       CASE WHEN history = 0 THEN '0' WHEN history < 5 THEN '1-4' WHEN history < 20 THEN '5-19'
            WHEN history < 100 THEN '20-99' ELSE '100+' END AS band,
       count(*) AS pair_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM histories GROUP BY ALL
