WITH {{usable}},
matrix AS (FROM usable),
{{cosines}}
SELECT movieid, pos, similar_movieid, common_users, similarity FROM cosines WHERE pos <= 10
