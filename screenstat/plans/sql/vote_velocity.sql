SELECT tconst, CAST(observed_at AS DATE) AS day, count(DISTINCT observed_at)::BIGINT AS observations,
       min(numVotes) AS min_votes, max(numVotes) AS max_votes, max(numVotes) - min(numVotes) AS votes_gained
FROM rating_feed
WHERE numVotes IS NOT NULL AND received_at <= CAST(CAST(observed_at AS DATE) + 3 AS TIMESTAMP)
GROUP BY tconst, CAST(observed_at AS DATE)
