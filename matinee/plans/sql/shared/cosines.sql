norms AS (SELECT movieid, sqrt(sum(rating * rating)) AS norm FROM matrix GROUP BY movieid),
products AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS common_users,
           sum(a.rating * b.rating) AS product
    FROM matrix a JOIN matrix b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL HAVING count(*) >= 5
),
cosines AS (
    SELECT p.movieid, similar_movieid, common_users, product / (a.norm * b.norm) AS similarity,
           row_number() OVER (
               PARTITION BY p.movieid ORDER BY round(similarity, 9) DESC, similar_movieid
           )::INT AS pos
    FROM products p
    JOIN norms a ON a.movieid = p.movieid
    JOIN norms b ON b.movieid = p.similar_movieid
    WHERE a.norm > 0 AND b.norm > 0
)
