-- needs: titles
-- One row per stripped, non-empty genre token of a rated title, with the hc flag.
token_pieces AS (
  SELECT tconst, averageRating, numVotes, startYear,
         coalesce(numVotes, 0) >= 1000 AS hc,
         unnest(string_split(genres, ',')) AS piece
  FROM titles
  WHERE averageRating IS NOT NULL AND genres IS NOT NULL
),
rated_tokens AS (
  SELECT tconst, averageRating, numVotes, startYear, hc,
         regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre
  FROM token_pieces
  WHERE regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
)
