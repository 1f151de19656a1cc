WITH {{cells}}
SELECT tagid, tag, count(DISTINCT movieid) AS movie_count, count(rating) AS rating_count,
       sum(relevance * rating) / sum(relevance) FILTER (rating IS NOT NULL) AS weighted_rating
FROM genome_tags
LEFT JOIN (FROM cells WHERE relevance > 0) USING (tagid)
LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movieid)
GROUP BY tagid, tag
