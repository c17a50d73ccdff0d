-- needs: rated_tokens
SELECT genre, count(*)::BIGINT AS title_count, avg(averageRating) AS mean_rating, avg(numVotes) AS mean_votes
FROM rated_tokens
GROUP BY genre
ORDER BY round(avg(averageRating), 9) DESC, count(*) DESC, genre
