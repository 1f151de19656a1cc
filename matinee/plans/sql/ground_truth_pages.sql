WITH {{truth}},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY userid ORDER BY movieid) - 1) // 1000 AS page
    FROM truth
)
SELECT userid, page, list(movieid ORDER BY movieid) AS movieids,
       list(if(isnan(rating), NULL, rating) ORDER BY movieid) AS rating_values
FROM paged GROUP BY userid, page
