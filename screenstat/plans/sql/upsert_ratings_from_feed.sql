-- needs: feed_latest
SELECT coalesce(b.tconst, f.tconst) AS tconst,
       CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE b.averageRating END AS averageRating,
       CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE b.numVotes END AS numVotes,
       f.observed_at AS updated_at
FROM rating_base b FULL OUTER JOIN feed_latest f ON b.tconst = f.tconst
