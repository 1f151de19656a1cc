WITH {{lines}}
SELECT delivery_no, id1 AS userid, id2 AS movieid, third AS tag, ts
FROM typed WHERE file_kind = 'tag'
