scored AS (
    SELECT model_name, userid, movieid, rating, prediction, prediction - rating AS miss
    FROM scores JOIN truth USING (userid, movieid)
    WHERE isfinite(prediction) AND isfinite(rating)
)
