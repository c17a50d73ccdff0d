-- needs: genre_cohorts, market_compare
WITH pairs AS (
  SELECT runtimeMinutes::DOUBLE AS x, averageRating AS y, coalesce(numVotes, 0) >= 1000 AS hc
  FROM titles WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL
),
corr AS (
  SELECT
    CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
         THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS c_full,
    CASE WHEN count(*) FILTER (WHERE hc) >= 2 AND regr_sxx(y, x) FILTER (WHERE hc) > 0 AND regr_syy(y, x) FILTER (WHERE hc) > 0
         THEN regr_sxy(y, x) FILTER (WHERE hc) / sqrt(regr_sxx(y, x) FILTER (WHERE hc) * regr_syy(y, x) FILTER (WHERE hc)) END AS c_hc
  FROM pairs
),
metrics AS (
  SELECT 'overall_mean_rating_diff' AS metric, avg(averageRating) AS full_value,
         avg(averageRating) FILTER (WHERE coalesce(numVotes, 0) >= 1000) AS hc_value,
         abs(avg(averageRating) - avg(averageRating) FILTER (WHERE coalesce(numVotes, 0) >= 1000)) AS abs_diff,
         0.2 AS threshold
  FROM titles
  UNION ALL
  SELECT 'genre_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc), avg(abs_diff), 0.2 FROM compared_genres
  UNION ALL
  SELECT 'decade_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc),
         avg(abs(mean_rating_full - mean_rating_hc)), 0.2 FROM compared_decades
  UNION ALL
  SELECT 'runtime_bin_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc), avg(abs_diff), 0.2 FROM compared_runtime
  UNION ALL
  SELECT 'votes_bin_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc), avg(abs_diff), 0.15 FROM compared_votes
  UNION ALL
  SELECT 'runtime_rating_corr_diff', c_full, c_hc, abs(c_full - c_hc), 0.1 FROM corr
  UNION ALL
  SELECT 'genre_top10_rank_shift_max', 0.0, 0.0, max_shift::DOUBLE, 3.0 FROM rank_shift
)
SELECT metric, full_value::DOUBLE AS full_value, hc_value::DOUBLE AS hc_value, abs_diff::DOUBLE AS abs_diff,
       threshold::DOUBLE AS threshold, coalesce(round(abs_diff, 9) > threshold, false) AS changed_flag
FROM metrics
