WITH {{lines}},
deliveries AS (
    SELECT delivery_no, lag(delivery_no) OVER (ORDER BY delivery_no) AS previous_no
    FROM (SELECT DISTINCT delivery_no FROM csv_lines WHERE file_kind = 'rating')
),
states AS (
    SELECT delivery_no, id1, id2,
           list_sort(list(DISTINCT {'rating': try_cast(third AS DOUBLE), 'day': ts})) AS state
    FROM typed WHERE file_kind = 'rating' AND id1 IS NOT NULL AND id2 IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT d.delivery_no, id1, id2, state AS old_state
    FROM deliveries d JOIN states s ON s.delivery_no = d.previous_no
)
SELECT delivery_no, previous_no,
       count(state) FILTER (old_state IS NULL) AS added,
       count(old_state) FILTER (state IS NULL) AS removed,
       count(state) FILTER (old_state IS NOT NULL AND state IS DISTINCT FROM old_state) AS changed,
       count(state) FILTER (state IS NOT DISTINCT FROM old_state) AS unchanged
FROM deliveries
LEFT JOIN (FROM states FULL JOIN earlier USING (delivery_no, id1, id2)) USING (delivery_no)
GROUP BY delivery_no, previous_no
