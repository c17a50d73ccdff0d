SELECT runtime_bin, title_count, mean_rating, mean_votes
FROM mart_stage1_runtime_bins
ORDER BY CASE runtime_bin
  WHEN '0-60' THEN 0 WHEN '61-90' THEN 1 WHEN '91-120' THEN 2 WHEN '121-150' THEN 3
  WHEN '151-180' THEN 4 WHEN '181-240' THEN 5 WHEN '241+' THEN 6 ELSE 7 END, runtime_bin
