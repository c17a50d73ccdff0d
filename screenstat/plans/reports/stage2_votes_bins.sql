SELECT crawl_id, votes_bin, title_count, mean_rating, median_rating, mean_votes
FROM mart_stage2_votes_bins
ORDER BY crawl_id, CASE votes_bin
  WHEN '0-1K' THEN 0 WHEN '1K-10K' THEN 1 WHEN '10K-50K' THEN 2 WHEN '50K-100K' THEN 3
  WHEN '100K-500K' THEN 4 WHEN '500K+' THEN 5 ELSE 6 END, votes_bin
