WITH {{lines}}
SELECT delivery_no, file_kind, count(*) FILTER (is_valid) AS loaded_count,
       count(*) FILTER (NOT is_valid) AS rejected_count
FROM checked GROUP BY delivery_no, file_kind
