-- needs: feed_latest
WITH j AS (
  SELECT b.tconst, b.averageRating AS dump_rating, f.averageRating AS feed_rating, b.numVotes AS dump_votes,
         f.numVotes AS feed_votes, CAST(round(10 * f.averageRating) - round(10 * b.averageRating) AS BIGINT) AS t
  FROM rating_base b JOIN feed_latest f ON b.tconst = f.tconst
  WHERE b.averageRating IS NOT NULL AND b.numVotes IS NOT NULL
)
SELECT tconst, dump_rating, feed_rating, dump_votes, feed_votes, t / 10.0 AS rating_change,
       feed_votes - dump_votes AS votes_change
FROM j WHERE abs(t) >= 5 OR feed_votes - dump_votes < 0
