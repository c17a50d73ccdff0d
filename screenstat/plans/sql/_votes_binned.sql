-- needs: titles
-- Titles with votes and rating, with the market votes bin (null when out of range).
votes_bins(ord, votes_bin) AS (
  VALUES (0, '0-10'), (1, '11-50'), (2, '51-100'), (3, '101-500'), (4, '501-1k'), (5, '1k-5k'),
         (6, '5k-10k'), (7, '10k-50k'), (8, '50k-100k'), (9, '100k-500k'), (10, '500k+')
),
votes_rows AS (
  SELECT averageRating, numVotes, coalesce(numVotes, 0) >= 1000 AS hc,
    CASE WHEN numVotes >= 0 AND numVotes <= 10 THEN '0-10'
         WHEN numVotes > 10 AND numVotes <= 50 THEN '11-50'
         WHEN numVotes > 50 AND numVotes <= 100 THEN '51-100'
         WHEN numVotes > 100 AND numVotes <= 500 THEN '101-500'
         WHEN numVotes > 500 AND numVotes <= 1000 THEN '501-1k'
         WHEN numVotes > 1000 AND numVotes <= 5000 THEN '1k-5k'
         WHEN numVotes > 5000 AND numVotes <= 10000 THEN '5k-10k'
         WHEN numVotes > 10000 AND numVotes <= 50000 THEN '10k-50k'
         WHEN numVotes > 50000 AND numVotes <= 100000 THEN '50k-100k'
         WHEN numVotes > 100000 AND numVotes <= 500000 THEN '100k-500k'
         WHEN numVotes > 500000 AND numVotes <= 999999999 THEN '500k+' END AS bin
  FROM titles
  WHERE numVotes IS NOT NULL AND averageRating IS NOT NULL
)
