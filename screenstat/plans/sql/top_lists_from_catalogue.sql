-- needs: best_titles
WITH wanted AS (
  SELECT *, coalesce(lower(sort_by) = 'user_rating', false) AS by_rating,
         CASE WHEN lower(sort_by) IN ('user_rating', 'vote_count') THEN coalesce(lower(sort_order) = 'desc', false)
              ELSE coalesce(lower(sort_order) <> 'desc', true) END AS falling
  FROM crawl_requests
),
placed AS (
  SELECT c.crawl_id, c.title_limit, t.*,
    row_number() OVER (
      PARTITION BY c.crawl_id
      ORDER BY CASE WHEN by_rating THEN CASE WHEN falling THEN -averageRating ELSE averageRating END END,
               CASE WHEN falling OR by_rating THEN -numVotes ELSE numVotes END NULLS LAST, tconst) AS rank
  FROM wanted c JOIN catalogue t ON t.averageRating BETWEEN c.min_rating AND c.max_rating
)
SELECT crawl_id, rank, tconst, coalesce(primaryTitle, '') AS title, titleType, startYear AS year, runtimeMinutes, genres,
       averageRating, numVotes, 'https://titles.example.org/title/' || tconst || '/' AS title_url
FROM placed WHERE rank <= title_limit
