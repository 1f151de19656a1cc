WITH {{lines}}
SELECT delivery_no,
       if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), try_cast(f[1] AS BIGINT), NULL) AS movieid,
       nullif(nullif(f[2], ''), 'null') AS title,
       nullif(nullif(f[3], ''), 'null') AS genres
FROM lines WHERE file_kind = 'movie' AND line_text <> '' AND sound AND len(f) <= 3
