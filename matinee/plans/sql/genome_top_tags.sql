WITH {{cells}}
SELECT movieid, row_number() OVER (PARTITION BY movieid ORDER BY relevance DESC, tagid)::INT AS pos,
       tagid, tag, relevance
FROM cells JOIN genome_tags USING (tagid) QUALIFY pos <= 10
