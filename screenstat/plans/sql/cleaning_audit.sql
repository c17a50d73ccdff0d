-- needs: lists
WITH b AS (SELECT crawl_id, count(*) AS n FROM ranked_lists WHERE crawl_id IS NOT NULL GROUP BY crawl_id),
a AS (
  SELECT crawl_id, count(*) AS n,
    MAP {'rank': count(*) FILTER (WHERE rank IS NULL), 'tconst': count(*) FILTER (WHERE tconst IS NULL),
         'title': count(*) FILTER (WHERE title IS NULL), 'titleType': count(*) FILTER (WHERE titleType IS NULL),
         'year': count(*) FILTER (WHERE year IS NULL), 'runtimeMinutes': count(*) FILTER (WHERE runtimeMinutes IS NULL),
         'genres': count(*) FILTER (WHERE genres IS NULL), 'averageRating': count(*) FILTER (WHERE averageRating IS NULL),
         'numVotes': count(*) FILTER (WHERE numVotes IS NULL), 'title_url': count(*) FILTER (WHERE title_url IS NULL)} AS m
  FROM lists GROUP BY crawl_id
)
SELECT b.crawl_id, b.n::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after,
       (b.n - coalesce(a.n, 0))::BIGINT AS rows_dropped, a.m AS null_counts_after
FROM b LEFT JOIN a ON a.crawl_id = b.crawl_id
