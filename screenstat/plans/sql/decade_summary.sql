-- needs: titles
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, count(*)::BIGINT AS title_count,
       avg(averageRating) AS mean_rating, avg(numVotes) AS mean_votes
FROM titles
WHERE startYear IS NOT NULL AND averageRating IS NOT NULL
GROUP BY 1
ORDER BY 1
