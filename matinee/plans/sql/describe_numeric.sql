WITH summarised (source, name) AS (
    SELECT 'ratings', unnest(['userid', 'movieid', 'rating'])
    UNION ALL SELECT 'genome_scores', unnest(['movieid', 'tagid', 'relevance'])
    UNION ALL SELECT 'model_scores', unnest(['userid', 'movieid', 'prediction'])
),
numbers (source, name, value) AS (
    SELECT 'ratings', unnest(['userid', 'movieid', 'rating']), unnest([userid, movieid, rating])
    FROM ratings
    UNION ALL
    SELECT 'genome_scores', unnest(['movieid', 'tagid', 'relevance']),
           unnest([movieid, tagid, relevance])
    FROM genome_scores
    UNION ALL
    SELECT 'model_scores', unnest(['userid', 'movieid', 'prediction']),
           unnest([userid, movieid, prediction])
    FROM model_scores
),
{{summary}}
SELECT * RENAME (source AS table_name, name AS column_name) FROM summary
