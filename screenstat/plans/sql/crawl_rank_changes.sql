-- needs: lists
WITH c AS (
  SELECT crawl_id, lag(crawl_id) OVER (PARTITION BY min_rating, max_rating, locale, sort_by, sort_order, title_limit
                                       ORDER BY requested_at, crawl_id) AS prev_crawl_id
  FROM crawl_requests WHERE crawl_id IN (SELECT crawl_id FROM lists)
),
p AS (SELECT * FROM c WHERE prev_crawl_id IS NOT NULL),
cur AS (SELECT p.crawl_id, p.prev_crawl_id, l.tconst, l.rank FROM p JOIN lists l ON l.crawl_id = p.crawl_id),
prv AS (SELECT p.crawl_id, p.prev_crawl_id, l.tconst, l.rank AS prev_rank FROM p JOIN lists l ON l.crawl_id = p.prev_crawl_id)
SELECT coalesce(cur.crawl_id, prv.crawl_id) AS crawl_id, coalesce(cur.prev_crawl_id, prv.prev_crawl_id) AS prev_crawl_id,
       coalesce(cur.tconst, prv.tconst) AS tconst, cur.rank, prv.prev_rank,
       (prv.prev_rank - cur.rank)::BIGINT AS rank_change,
       CASE WHEN prv.prev_rank IS NULL THEN 'new' WHEN cur.rank IS NULL THEN 'left'
            WHEN prv.prev_rank - cur.rank > 0 THEN 'up' WHEN prv.prev_rank - cur.rank < 0 THEN 'down' ELSE 'same' END AS status
FROM cur FULL OUTER JOIN prv ON cur.crawl_id = prv.crawl_id AND cur.tconst = prv.tconst
