-- needs: votes_binned
SELECT b.votes_bin, count(r.bin)::BIGINT AS title_count, avg(r.averageRating) AS mean_rating
FROM votes_bins b LEFT JOIN votes_rows r ON r.bin = b.votes_bin
WHERE EXISTS (SELECT 1 FROM votes_rows)
GROUP BY b.ord, b.votes_bin
ORDER BY b.ord
