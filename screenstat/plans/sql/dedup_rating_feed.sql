SELECT tconst, averageRating, numVotes, observed_at, min(received_at) AS received_at
FROM rating_feed GROUP BY tconst, observed_at, averageRating, numVotes
