-- needs: feed_latest
WITH sides AS (
  SELECT 'before' AS side, b.genres, r.averageRating, r.numVotes FROM basics_clean b JOIN rating_base r ON b.tconst = r.tconst
  UNION ALL
  SELECT 'after', b.genres, CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE r.averageRating END,
         CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE r.numVotes END
  FROM basics_clean b LEFT JOIN rating_base r ON b.tconst = r.tconst LEFT JOIN feed_latest f ON b.tconst = f.tconst
),
pieces AS (SELECT side, averageRating, numVotes, unnest(string_split(genres, ',')) AS piece FROM sides WHERE averageRating IS NOT NULL),
tokens AS (
  SELECT side, averageRating, numVotes, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre FROM pieces
)
SELECT genre,
       count(*) FILTER (WHERE side = 'before') AS count_before, count(*) FILTER (WHERE side = 'after') AS count_after,
       avg(averageRating) FILTER (WHERE side = 'before') AS mean_rating_before, avg(averageRating) FILTER (WHERE side = 'after') AS mean_rating_after,
       avg(numVotes) FILTER (WHERE side = 'before') AS mean_votes_before, avg(numVotes) FILTER (WHERE side = 'after') AS mean_votes_after
FROM tokens WHERE genre <> '' GROUP BY genre
