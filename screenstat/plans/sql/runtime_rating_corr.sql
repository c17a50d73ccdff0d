-- needs: titles
WITH p AS (
  SELECT runtimeMinutes::DOUBLE AS x, averageRating AS y, coalesce(numVotes, 0) >= 1000 AS hc
  FROM titles WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL
),
c AS (
  SELECT 'full' AS cohort, count(*) AS pairs, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM p
  UNION ALL
  SELECT 'hc', count(*), regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x) FROM p WHERE hc
)
SELECT cohort, pairs::BIGINT AS pairs,
       CASE WHEN pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM c
