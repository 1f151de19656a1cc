WITH {{reports}}
SELECT movieid, title, avg_rating FROM rated
