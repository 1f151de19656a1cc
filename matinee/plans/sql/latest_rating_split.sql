SELECT *, row_number() OVER (own ORDER BY ts DESC NULLS LAST, movieid DESC) * 100
              <= count(*) OVER own * 30 AS is_test
FROM (SELECT DISTINCT * FROM ratings) WINDOW own AS (PARTITION BY userid)
