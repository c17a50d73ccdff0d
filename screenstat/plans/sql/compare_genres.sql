-- needs: genre_cohorts
SELECT genre, mean_rating_full, mean_rating_hc, abs_diff FROM compared_genres
ORDER BY round(mean_rating_full, 9) DESC, genre
