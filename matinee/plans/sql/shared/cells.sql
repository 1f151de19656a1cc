cells AS (
    SELECT movieid, tagid, max(relevance) AS relevance
    FROM genome_scores SEMI JOIN movies USING (movieid) SEMI JOIN genome_tags USING (tagid)
    WHERE isfinite(relevance) GROUP BY movieid, tagid
)
