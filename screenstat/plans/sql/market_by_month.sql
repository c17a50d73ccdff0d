-- needs: feed_latest
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', observed_at) AS DATE) AS month FROM rating_feed
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
latest AS (
  SELECT m.month, f.* FROM months m JOIN rating_feed f ON f.observed_at < m.month + INTERVAL 1 MONTH
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month, tconst ORDER BY observed_at DESC, received_at DESC, numVotes DESC, averageRating DESC) = 1
),
shown AS (
  SELECT m.month, b.genres, CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE r.averageRating END AS averageRating,
         CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE r.numVotes END AS numVotes
  FROM months m CROSS JOIN basics_clean b LEFT JOIN rating_base r ON b.tconst = r.tconst
  LEFT JOIN latest f ON f.tconst = b.tconst AND f.month = m.month
),
pieces AS (SELECT month, averageRating, numVotes, unnest(string_split(genres, ',')) AS piece FROM shown WHERE averageRating IS NOT NULL),
tokens AS (
  SELECT month, averageRating, numVotes, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre FROM pieces
)
SELECT month, genre, count(*)::BIGINT AS title_count, avg(averageRating) AS mean_rating, avg(numVotes) AS mean_votes
FROM tokens WHERE genre <> '' GROUP BY month, genre
