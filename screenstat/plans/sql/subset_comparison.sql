-- needs: titles
SELECT 'full' AS subset, count(*)::BIGINT AS rows, avg(averageRating) AS mean_rating, avg(numVotes) AS mean_votes
FROM titles
UNION ALL
SELECT 'numVotes>=1000', count(*)::BIGINT, avg(averageRating), avg(numVotes)
FROM titles WHERE coalesce(numVotes, 0) >= 1000
