-- The cleaned dumps and the titles table.  Whitespace is the Unicode White_Space set.
basics_text AS (
  SELECT
    nullif(nullif(tconst, '\N'), '') AS tconst,
    nullif(nullif(titleType, '\N'), '') AS titleType,
    nullif(nullif(primaryTitle, '\N'), '') AS primaryTitle,
    nullif(nullif(originalTitle, '\N'), '') AS originalTitle,
    regexp_replace(nullif(nullif(isAdult, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS isAdult_s,
    regexp_replace(nullif(nullif(startYear, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS startYear_s,
    regexp_replace(nullif(nullif(endYear, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS endYear_s,
    regexp_replace(nullif(nullif(runtimeMinutes, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS runtime_s,
    nullif(nullif(genres, '\N'), '') AS genres
  FROM title_basics
),
basics_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(isAdult_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(isAdult_s AS DOUBLE) END AS isAdult_d,
    CASE WHEN regexp_full_match(startYear_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(startYear_s AS DOUBLE) END AS startYear_d,
    CASE WHEN regexp_full_match(endYear_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(endYear_s AS DOUBLE) END AS endYear_d,
    CASE WHEN regexp_full_match(runtime_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(runtime_s AS DOUBLE) END AS runtime_d
  FROM basics_text
),
basics_clean AS (
  SELECT tconst, titleType, primaryTitle, originalTitle,
    CASE WHEN isfinite(isAdult_d) AND isAdult_d = floor(isAdult_d) AND isAdult_d BETWEEN -2147483648 AND 2147483647 THEN CAST(isAdult_d AS INTEGER) END AS isAdult,
    CASE WHEN isfinite(startYear_d) AND startYear_d = floor(startYear_d) AND startYear_d BETWEEN -2147483648 AND 2147483647 THEN CAST(startYear_d AS INTEGER) END AS startYear,
    CASE WHEN isfinite(endYear_d) AND endYear_d = floor(endYear_d) AND endYear_d BETWEEN -2147483648 AND 2147483647 THEN CAST(endYear_d AS INTEGER) END AS endYear,
    CASE WHEN isfinite(runtime_d) AND runtime_d = floor(runtime_d) AND runtime_d BETWEEN -2147483648 AND 2147483647 THEN CAST(runtime_d AS INTEGER) END AS runtimeMinutes,
    genres
  FROM basics_num
  WHERE tconst IS NOT NULL
),
ratings_text AS (
  SELECT
    nullif(nullif(tconst, '\N'), '') AS tconst,
    regexp_replace(nullif(nullif(averageRating, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rating_s,
    regexp_replace(nullif(nullif(numVotes, '\N'), ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS votes_s
  FROM title_ratings
),
ratings_num AS (
  SELECT tconst,
    CASE WHEN regexp_full_match(rating_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rating_s AS DOUBLE) END AS rating_d,
    CASE WHEN regexp_full_match(votes_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(votes_s AS DOUBLE) END AS votes_d
  FROM ratings_text
),
ratings_clean AS (
  SELECT tconst,
    CASE WHEN isfinite(rating_d) THEN rating_d END AS averageRating,
    CASE WHEN isfinite(votes_d) AND votes_d = floor(votes_d) AND votes_d BETWEEN -9.2e18 AND 9.2e18 THEN CAST(votes_d AS BIGINT) END AS numVotes
  FROM ratings_num
  WHERE tconst IS NOT NULL
),
titles AS (
  SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult, b.startYear, b.endYear,
         b.runtimeMinutes, b.genres, r.averageRating, r.numVotes
  FROM basics_clean b LEFT JOIN ratings_clean r ON b.tconst = r.tconst
)
