-- needs: enriched, rated_tokens
WITH m AS (SELECT genre, count(*) AS n FROM rated_tokens GROUP BY genre)
SELECT s.crawl_id, s.genre, s.title_count AS top1000_count, coalesce(m.n, 0)::BIGINT AS full_count,
       CASE WHEN coalesce(m.n, 0) > 0 THEN s.title_count::DOUBLE / m.n END AS top1000_to_full_ratio
FROM structure s LEFT JOIN m ON s.genre = m.genre
