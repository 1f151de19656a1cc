training AS (
    SELECT DISTINCT * FROM ratings ANTI JOIN holdout_ratings USING (userid, movieid)
    WHERE isfinite(rating)
)
