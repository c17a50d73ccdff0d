WITH one AS (
  SELECT tconst, observed_at, averageRating, numVotes FROM rating_feed
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY received_at DESC, numVotes DESC, averageRating DESC) = 1
),
marked AS (
  SELECT *, averageRating IS DISTINCT FROM lag(averageRating) OVER (PARTITION BY tconst ORDER BY observed_at) AS starts FROM one
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY tconst ORDER BY observed_at) AS run FROM marked),
periods AS (
  SELECT tconst, run, min(averageRating) AS averageRating, min(observed_at) AS valid_from,
         arg_min(numVotes, observed_at) AS first_votes, arg_max(numVotes, observed_at) AS last_votes, count(*) AS observations
  FROM numbered GROUP BY tconst, run
)
SELECT tconst, averageRating, valid_from, lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to,
       first_votes, last_votes, observations
FROM periods
