-- needs: rated_tokens
WITH s AS (
  SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, genre,
         count(*) AS n_full, avg(averageRating) AS mean_rating_full,
         count(*) FILTER (WHERE hc) AS n_hc, avg(averageRating) FILTER (WHERE hc) AS mean_rating_hc
  FROM rated_tokens WHERE startYear IS NOT NULL GROUP BY 1, 2
)
SELECT decade, genre, mean_rating_full, mean_rating_hc, abs(mean_rating_full - mean_rating_hc) AS abs_diff,
       coalesce(round(abs(mean_rating_full - mean_rating_hc), 9) > 0.2, false) AS changed_flag
FROM s WHERE n_full >= 20 AND n_hc >= 20
