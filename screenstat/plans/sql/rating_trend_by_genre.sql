-- needs: rated_tokens
WITH g AS (
  SELECT genre, count(*) AS n, avg(startYear::DOUBLE) AS mx, avg(averageRating) AS my,
         regr_sxx(averageRating, startYear::DOUBLE) AS sxx, regr_syy(averageRating, startYear::DOUBLE) AS syy,
         regr_sxy(averageRating, startYear::DOUBLE) AS sxy
  FROM rated_tokens WHERE startYear IS NOT NULL GROUP BY genre
)
SELECT genre, n::BIGINT AS n,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM g
