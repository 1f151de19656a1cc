WITH counted AS (
    SELECT movieid, lower(trim(regexp_replace(tag, '[ \t\r\n]+', ' ', 'g'), ' ')) AS tag,
           count(DISTINCT userid) AS user_count
    FROM movie_tags SEMI JOIN movies USING (movieid) GROUP BY 1, 2
)
SELECT movieid, row_number() OVER (PARTITION BY movieid ORDER BY user_count DESC, tag)::INT AS pos,
       tag, user_count
FROM counted WHERE tag <> '' QUALIFY pos <= 5
