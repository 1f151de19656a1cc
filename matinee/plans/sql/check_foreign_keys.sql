SELECT 'movieid' AS column_name, movieid AS missing_id, count(*) AS row_count
FROM genome_scores ANTI JOIN movies USING (movieid) WHERE movieid IS NOT NULL GROUP BY movieid
UNION ALL
SELECT 'tagid', tagid, count(*)
FROM genome_scores ANTI JOIN genome_tags USING (tagid) WHERE tagid IS NOT NULL GROUP BY tagid
