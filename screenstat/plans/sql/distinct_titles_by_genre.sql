-- needs: titles
WITH pieces AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS piece FROM titles WHERE genres IS NOT NULL
),
toks AS (
  SELECT tconst, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre
  FROM pieces
)
SELECT genre, count(DISTINCT tconst)::BIGINT AS titles_est FROM toks WHERE genre <> '' GROUP BY genre
