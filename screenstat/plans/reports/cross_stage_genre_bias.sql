SELECT listed.crawl_id, listed.genre, listed.title_count AS top1000_count,
       coalesce(rated.title_count, 0L) AS full_count,
       try_divide(listed.title_count, rated.title_count) AS top1000_to_full_ratio
FROM mart_stage2_genre_structure AS listed
LEFT JOIN mart_stage1_genre_rating AS rated USING (genre)
ORDER BY crawl_id, round(top1000_to_full_ratio, 9) DESC NULLS LAST, genre
