-- needs: market_compare
SELECT votes_bin, mean_rating_full, mean_rating_hc, abs_diff FROM compared_votes ORDER BY ord
