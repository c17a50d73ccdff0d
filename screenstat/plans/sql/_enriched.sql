-- needs: titles, lists
-- Lists enriched from one titles row per id, and their known genre tokens.
best_titles AS (
  SELECT * FROM titles WHERE tconst IN (SELECT tconst FROM lists)
  QUALIFY row_number() OVER (
    PARTITION BY tconst
    ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST, primaryTitle NULLS LAST, titleType NULLS LAST,
             originalTitle NULLS LAST, isAdult NULLS LAST, startYear NULLS LAST, endYear NULLS LAST,
             runtimeMinutes NULLS LAST, genres NULLS LAST) = 1
),
enriched AS (
  SELECT l.crawl_id, l.rank, l.tconst,
    coalesce(nullif(l.title, ''), t.primaryTitle, '') AS title,
    coalesce(t.titleType, l.titleType) AS titleType,
    coalesce(t.startYear, l.year) AS startYear,
    coalesce(t.runtimeMinutes, l.runtimeMinutes) AS runtimeMinutes,
    coalesce(t.genres, l.genres) AS genres,
    coalesce(l.averageRating, t.averageRating) AS averageRating,
    coalesce(l.numVotes, t.numVotes) AS numVotes,
    l.title_url,
    CAST(floor(coalesce(t.startYear, l.year) / 10) * 10 AS INTEGER) AS decade
  FROM lists l LEFT JOIN best_titles t ON l.tconst = t.tconst
),
known_pieces AS (
  SELECT e.*, unnest(string_split(coalesce(e.genres, 'Unknown'), ',')) AS piece FROM enriched e
),
known_tokens AS (
  SELECT * EXCLUDE (piece, genre0), genre0 AS genre FROM (
    SELECT *, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre0 FROM known_pieces
  ) WHERE genre0 NOT IN ('', 'Unknown')
),
thresholds AS (
  SELECT crawl_id, quantile_cont(averageRating, 0.75) AS rating_p75, quantile_cont(numVotes::DOUBLE, 0.75) AS votes_p75
  FROM enriched GROUP BY crawl_id
),
flagged AS (
  SELECT e.*, coalesce(round(e.averageRating, 9) >= round(t.rating_p75, 9) AND e.numVotes >= t.votes_p75, false) AS core_winner
  FROM enriched e LEFT JOIN thresholds t ON e.crawl_id = t.crawl_id
),
profile AS (
  SELECT crawl_id, core_winner, CASE WHEN core_winner THEN 'core_winners' ELSE 'others' END AS "group",
    count(DISTINCT tconst)::BIGINT AS title_count, avg(averageRating) AS mean_rating, avg(numVotes) AS mean_votes,
    avg(runtimeMinutes) AS mean_runtime, avg(startYear) AS mean_year
  FROM flagged GROUP BY crawl_id, core_winner
),
structure AS (
  SELECT crawl_id, genre, count(DISTINCT tconst)::BIGINT AS title_count, avg(averageRating) AS mean_rating,
         avg(numVotes) AS mean_votes
  FROM known_tokens GROUP BY crawl_id, genre
),
catalogue_pieces AS (
  SELECT tconst, unnest(string_split(coalesce(genres, 'Unknown'), ',')) AS piece FROM titles
),
catalogue_genres AS (
  SELECT genre, count(DISTINCT tconst) AS full_count FROM (
    SELECT tconst, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre FROM catalogue_pieces
  ) WHERE genre NOT IN ('', 'Unknown') GROUP BY genre
),
penetration AS (
  SELECT s.crawl_id, s.genre, s.title_count AS top1000_count, c.full_count::BIGINT AS full_count,
    CASE WHEN c.full_count > 0 THEN s.title_count / c.full_count END AS penetration_ratio,
    s.title_count / greatest(1, z.n) AS top1000_share
  FROM structure s
  LEFT JOIN catalogue_genres c ON s.genre = c.genre
  LEFT JOIN (SELECT crawl_id, count(DISTINCT tconst) AS n FROM enriched GROUP BY crawl_id) z ON s.crawl_id = z.crawl_id
),
top_runtime AS (
  SELECT c.crawl_id, b.ord, b.runtime_bin, count(DISTINCT r.tconst)::BIGINT AS title_count,
         avg(r.averageRating) AS mean_rating, avg(r.numVotes) AS mean_votes
  FROM (SELECT DISTINCT crawl_id FROM enriched WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL) c
  CROSS JOIN (VALUES (0, '0-60'), (1, '61-90'), (2, '91-120'), (3, '121-150'), (4, '151-180'), (5, '181-240'), (6, '241+')) b(ord, runtime_bin)
  LEFT JOIN (
    SELECT crawl_id, tconst, averageRating, numVotes,
      CASE WHEN runtimeMinutes >= 0 AND runtimeMinutes <= 60 THEN '0-60'
           WHEN runtimeMinutes > 60 AND runtimeMinutes <= 90 THEN '61-90'
           WHEN runtimeMinutes > 90 AND runtimeMinutes <= 120 THEN '91-120'
           WHEN runtimeMinutes > 120 AND runtimeMinutes <= 150 THEN '121-150'
           WHEN runtimeMinutes > 150 AND runtimeMinutes <= 180 THEN '151-180'
           WHEN runtimeMinutes > 180 AND runtimeMinutes <= 240 THEN '181-240'
           WHEN runtimeMinutes > 240 THEN '241+' END AS bin
    FROM enriched WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL
  ) r ON r.crawl_id = c.crawl_id AND r.bin = b.runtime_bin
  GROUP BY c.crawl_id, b.ord, b.runtime_bin
)
