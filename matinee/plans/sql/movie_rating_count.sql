WITH {{reports}}
SELECT movieid, title, rating_count FROM rated
