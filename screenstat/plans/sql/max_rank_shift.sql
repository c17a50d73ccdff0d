-- needs: genre_cohorts
SELECT max_shift, n_common FROM rank_shift
