-- needs: runtime_binned
SELECT b.runtime_bin, count(r.bin)::BIGINT AS title_count, avg(r.averageRating) AS mean_rating,
       avg(r.numVotes) AS mean_votes
FROM runtime_bins b LEFT JOIN runtime_rows r ON r.bin = b.runtime_bin
WHERE EXISTS (SELECT 1 FROM runtime_rows)
GROUP BY b.ord, b.runtime_bin
ORDER BY b.ord
