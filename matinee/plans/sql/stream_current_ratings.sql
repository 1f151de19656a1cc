WITH latest AS (
    FROM rating_events WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, event_id DESC) = 1
)
SELECT userid, movieid, event_id, rating, ts FROM latest WHERE NOT withdrawn
