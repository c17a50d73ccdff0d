-- needs: rated_tokens
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, genre, count(*)::BIGINT AS title_count,
       avg(averageRating) AS mean_rating
FROM rated_tokens
WHERE startYear IS NOT NULL
GROUP BY 1, 2
