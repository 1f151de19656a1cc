WITH {{reports}}
SELECT genres, avg_rating FROM q4
