-- needs: rated_tokens
-- Per genre: token-row count and mean rating of all titles and of the hc cohort.
genre_cohorts AS (
  SELECT genre, count(*) AS n_full, avg(averageRating) AS mean_full,
         count(*) FILTER (WHERE hc) AS n_hc, avg(averageRating) FILTER (WHERE hc) AS mean_hc
  FROM rated_tokens GROUP BY genre
),
compared_genres AS (
  SELECT genre, mean_full AS mean_rating_full, mean_hc AS mean_rating_hc, abs(mean_full - mean_hc) AS abs_diff
  FROM genre_cohorts WHERE n_full >= 30 AND n_hc >= 30
),
top_full AS (
  SELECT genre, row_number() OVER (ORDER BY round(mean_full, 9) DESC, genre) AS rk
  FROM genre_cohorts WHERE n_full >= 30 ORDER BY round(mean_full, 9) DESC, genre LIMIT 10
),
top_hc AS (
  SELECT genre, row_number() OVER (ORDER BY round(mean_hc, 9) DESC, genre) AS rk
  FROM genre_cohorts WHERE n_hc >= 30 ORDER BY round(mean_hc, 9) DESC, genre LIMIT 10
),
rank_shift AS (
  SELECT CAST(max(abs(f.rk - h.rk)) AS INTEGER) AS max_shift, CAST(count(*) AS INTEGER) AS n_common
  FROM top_full f JOIN top_hc h ON f.genre = h.genre
)
