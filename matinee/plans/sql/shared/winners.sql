winners AS (
    SELECT *, bool_or(event_id IS NULL) OVER pair AS was_loaded
    FROM (
        SELECT userid, movieid, rating, ts, NULL AS event_id, false AS withdrawn FROM ratings
        UNION ALL
        SELECT userid, movieid, rating, ts, event_id, withdrawn FROM rating_events
        WHERE ts IS NOT NULL
    )
    WINDOW pair AS (PARTITION BY userid, movieid)
    QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST) = 1
)
