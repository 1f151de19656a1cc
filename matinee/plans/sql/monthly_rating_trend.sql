WITH {{usable}},
dated AS (
    SELECT userid, rating, date_trunc('month', ts)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY userid) AS first_month
    FROM usable WHERE ts IS NOT NULL
)
SELECT month_start, count(*) AS rating_count, avg(rating) AS avg_rating,
       count(DISTINCT userid) AS active_users,
       count(DISTINCT userid) FILTER (month_start = first_month) AS new_users,
       sum(count(*)) OVER (ORDER BY month_start)::BIGINT AS running_count
FROM dated GROUP BY month_start
