-- needs: market_compare
SELECT runtime_bin, mean_rating_full, mean_rating_hc, abs_diff FROM compared_runtime ORDER BY ord
