-- needs: titles
-- Each title's latest usable feed row, and the dump base with one line per id.
feed_latest AS (
  SELECT tconst, averageRating, numVotes, observed_at, received_at FROM rating_feed
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, received_at DESC, numVotes DESC, averageRating DESC) = 1
),
rating_base AS (
  SELECT tconst, averageRating, numVotes FROM ratings_clean
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) = 1
)
