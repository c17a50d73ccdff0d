-- needs: rated_tokens
WITH s AS (
  SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, genre, count(*)::BIGINT AS title_count,
         avg(averageRating) AS mean_rating
  FROM rated_tokens WHERE startYear IS NOT NULL GROUP BY 1, 2
)
SELECT decade, genre, title_count, mean_rating FROM s
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY title_count DESC, round(mean_rating, 9) DESC, genre) = 1
ORDER BY decade
