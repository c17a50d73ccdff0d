-- needs: runtime_binned, votes_binned
-- Decade and bin comparisons of all titles against the hc cohort.
compared_decades AS (
  SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade,
         avg(averageRating) AS mean_rating_full,
         avg(averageRating) FILTER (WHERE coalesce(numVotes, 0) >= 1000) AS mean_rating_hc
  FROM titles WHERE startYear IS NOT NULL AND averageRating IS NOT NULL
  GROUP BY 1
  HAVING count(*) FILTER (WHERE coalesce(numVotes, 0) >= 1000) > 0
),
compared_runtime AS (
  SELECT b.ord, b.runtime_bin, avg(r.averageRating) AS mean_rating_full,
         avg(r.averageRating) FILTER (WHERE r.hc) AS mean_rating_hc,
         abs(avg(r.averageRating) - avg(r.averageRating) FILTER (WHERE r.hc)) AS abs_diff
  FROM runtime_bins b LEFT JOIN runtime_rows r ON r.bin = b.runtime_bin
  WHERE EXISTS (SELECT 1 FROM runtime_rows) AND EXISTS (SELECT 1 FROM runtime_rows WHERE hc)
  GROUP BY b.ord, b.runtime_bin
),
compared_votes AS (
  SELECT b.ord, b.votes_bin, avg(r.averageRating) AS mean_rating_full,
         avg(r.averageRating) FILTER (WHERE r.hc) AS mean_rating_hc,
         abs(avg(r.averageRating) - avg(r.averageRating) FILTER (WHERE r.hc)) AS abs_diff
  FROM votes_bins b LEFT JOIN votes_rows r ON r.bin = b.votes_bin
  WHERE EXISTS (SELECT 1 FROM votes_rows) AND EXISTS (SELECT 1 FROM votes_rows WHERE hc)
  GROUP BY b.ord, b.votes_bin
)
