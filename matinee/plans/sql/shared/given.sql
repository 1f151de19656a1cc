given AS (
    SELECT DISTINCT *, ts::DATE AS event_day FROM rating_events
    WHERE NOT withdrawn AND isfinite(rating) AND ts IS NOT NULL
)
