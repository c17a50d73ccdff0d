-- needs: lists
SELECT l.tconst, count(DISTINCT l.crawl_id)::BIGINT AS n_crawls, min(l.rank)::BIGINT AS best_rank,
       min(c.requested_at) AS first_seen, max(c.requested_at) AS last_seen
FROM lists l LEFT JOIN crawl_requests c ON l.crawl_id = c.crawl_id
GROUP BY l.tconst
