SELECT decade, title_count, mean_rating, mean_votes
FROM mart_stage1_decade_rating
ORDER BY decade
