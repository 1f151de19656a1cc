WITH {{usable}},
dated AS (SELECT movieid, year(ts)::INT AS rating_year, rating FROM usable WHERE ts IS NOT NULL),
predicted AS (
    SELECT rating_year, rating, (
        SELECT avg(rating) FROM dated earlier
        WHERE earlier.movieid = dated.movieid AND earlier.rating_year < dated.rating_year
    ) AS prediction
    FROM dated
)
SELECT rating_year, count(*) AS rating_count, count(prediction) AS scored_count,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM predicted GROUP BY rating_year
