SELECT userid, movieid, rating, ts, title, genres FROM ratings JOIN movies USING (movieid)
