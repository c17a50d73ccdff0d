SELECT crawl_id, `group`, title_count, mean_rating, mean_votes, mean_runtime, mean_year
FROM mart_stage2_core_profile
ORDER BY crawl_id, CASE WHEN `group` = 'core_winners' THEN 0 ELSE 1 END
