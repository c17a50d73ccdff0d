-- needs: titles, market_compare
SELECT decade, mean_rating_full, mean_rating_hc, abs(mean_rating_full - mean_rating_hc) AS abs_diff
FROM compared_decades ORDER BY decade
