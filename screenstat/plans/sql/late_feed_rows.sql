SELECT tconst, averageRating, numVotes, observed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM rating_feed
WHERE received_at > CAST(CAST(observed_at AS DATE) + 3 AS TIMESTAMP)
