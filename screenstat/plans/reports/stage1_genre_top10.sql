SELECT genre, title_count, mean_rating, mean_votes
FROM mart_stage1_genre_rating
ORDER BY round(mean_rating, 9) DESC, title_count DESC, genre
LIMIT 10
