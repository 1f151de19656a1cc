WITH {{lines}}
SELECT delivery_no, id1 AS userid, id2 AS movieid, try_cast(third AS DOUBLE) AS rating, ts
FROM typed WHERE file_kind = 'rating'
