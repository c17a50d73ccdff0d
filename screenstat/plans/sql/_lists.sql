-- The cleaned ranked lists: one row per (crawl_id, valid id) at its best rank, renumbered.
list_text AS (
  SELECT crawl_id, rank, tconst, title, titleType, year, runtimeMinutes, genres, averageRating, numVotes, title_url,
         regexp_replace(tconst, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS id,
         regexp_replace(rank, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rank_s,
         regexp_replace(year, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS year_s,
         regexp_replace(runtimeMinutes, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS runtime_s,
         regexp_replace(averageRating, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rating_s,
         regexp_replace(numVotes, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS votes_s
  FROM ranked_lists WHERE crawl_id IS NOT NULL
),
list_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(rank_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rank_s AS DOUBLE) END AS rank_d,
    CASE WHEN regexp_full_match(year_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(year_s AS DOUBLE) END AS year_d,
    CASE WHEN regexp_full_match(runtime_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(runtime_s AS DOUBLE) END AS runtime_d,
    CASE WHEN regexp_full_match(rating_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rating_s AS DOUBLE) END AS rating_d,
    CASE WHEN regexp_full_match(votes_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(votes_s AS DOUBLE) END AS votes_d
  FROM list_text
  WHERE id IS NOT NULL AND regexp_full_match(id, 'tt[0-9]+')
),
list_typed AS (
  SELECT *,
    CASE WHEN isfinite(rank_d) AND rank_d = floor(rank_d) AND rank_d BETWEEN -9.2e18 AND 9.2e18 THEN CAST(rank_d AS BIGINT) END AS rank_p
  FROM list_num
),
list_best AS (
  SELECT * FROM list_typed
  QUALIFY row_number() OVER (
    PARTITION BY crawl_id, id
    ORDER BY rank_p NULLS LAST, title NULLS LAST, titleType NULLS LAST, year NULLS LAST, runtimeMinutes NULLS LAST,
             genres NULLS LAST, averageRating NULLS LAST, numVotes NULLS LAST, title_url NULLS LAST) = 1
),
lists AS (
  SELECT crawl_id,
    CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY rank_p NULLS LAST, id) AS BIGINT) AS rank,
    id AS tconst,
    coalesce(regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS title,
    titleType,
    CASE WHEN isfinite(year_d) AND year_d = floor(year_d) AND year_d BETWEEN -2147483648 AND 2147483647 THEN CAST(year_d AS INTEGER) END AS year,
    CASE WHEN isfinite(runtime_d) AND runtime_d = floor(runtime_d) AND runtime_d BETWEEN -2147483648 AND 2147483647 THEN CAST(runtime_d AS INTEGER) END AS runtimeMinutes,
    genres,
    CASE WHEN isfinite(rating_d) THEN rating_d END AS averageRating,
    CASE WHEN isfinite(votes_d) AND votes_d = floor(votes_d) AND votes_d BETWEEN -9.2e18 AND 9.2e18 THEN CAST(votes_d AS BIGINT) END AS numVotes,
    title_url
  FROM list_best
)
