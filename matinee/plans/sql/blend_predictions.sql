WITH {{both_models}},
{{truth}}
SELECT ts, userid, movieid, title, genres, rating, 0.5 * collab + 0.5 * content AS prediction
FROM both_models JOIN truth USING (userid, movieid) JOIN movies USING (movieid)
WHERE ts IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
  AND NOT isnan(rating) AND NOT isnan(prediction)
