usable AS (SELECT DISTINCT * FROM ratings WHERE isfinite(rating))
