-- needs: enriched
WITH cells AS (
  SELECT crawl_id, decade, genre, count(DISTINCT tconst) AS n
  FROM known_tokens WHERE decade IS NOT NULL GROUP BY crawl_id, decade, genre
),
kept AS (
  SELECT crawl_id, genre FROM (SELECT crawl_id, genre, sum(n) AS total FROM cells GROUP BY crawl_id, genre)
  QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY total DESC, genre) <= 6
),
decades AS (SELECT DISTINCT crawl_id, decade FROM cells)
SELECT d.crawl_id, d.decade, k.genre, coalesce(c.n, 0)::BIGINT AS title_count
FROM decades d JOIN kept k ON d.crawl_id = k.crawl_id
LEFT JOIN cells c ON c.crawl_id = d.crawl_id AND c.decade = d.decade AND c.genre = k.genre
