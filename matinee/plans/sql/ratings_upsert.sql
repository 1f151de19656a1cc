WITH {{winners}}
SELECT userid, movieid, rating, ts,
       CASE WHEN event_id IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM winners WHERE NOT withdrawn
