-- needs: feed_latest
SELECT tconst, averageRating, numVotes, observed_at FROM feed_latest
