WITH g AS (
  SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, tconst, max(numVotes) - min(numVotes) AS votes_gained
  FROM rating_feed WHERE numVotes IS NOT NULL GROUP BY 1, 2
)
SELECT month, tconst, votes_gained, CAST(row_number() OVER (PARTITION BY month ORDER BY votes_gained DESC, tconst) AS INTEGER) AS rank_in_month
FROM g QUALIFY rank_in_month <= 10
