SELECT crawl_id, genre, title_count, mean_rating, mean_votes
FROM mart_stage2_genre_structure
ORDER BY crawl_id, title_count DESC, genre
