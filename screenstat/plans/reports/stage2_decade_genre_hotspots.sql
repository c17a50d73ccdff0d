SELECT crawl_id, decade, top_genre_by_count, top_genre_count, top_genre_mean_rating
FROM mart_stage2_decade_genre_hotspots
ORDER BY crawl_id, decade
