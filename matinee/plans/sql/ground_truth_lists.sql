WITH {{truth}}
SELECT userid, list(movieid ORDER BY movieid) AS movieids,
       list(if(isnan(rating), NULL, rating) ORDER BY movieid) AS rating_values
FROM truth GROUP BY userid
