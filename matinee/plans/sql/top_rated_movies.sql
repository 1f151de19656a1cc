WITH {{reports}}
SELECT movieid, title, avg_rating, rating_count FROM q5
