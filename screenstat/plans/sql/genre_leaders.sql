-- needs: best_titles
WITH pieces AS (
  SELECT *, unnest(string_split(genres, ',')) AS piece FROM catalogue WHERE averageRating IS NOT NULL AND numVotes >= 1000
),
tokens AS (
  SELECT DISTINCT regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS genre,
         tconst, primaryTitle, startYear, averageRating, numVotes
  FROM pieces
)
SELECT genre, row_number() OVER best::INTEGER AS rank_in_genre, tconst, primaryTitle, startYear, averageRating, numVotes
FROM tokens WHERE genre <> ''
WINDOW best AS (PARTITION BY genre ORDER BY averageRating DESC, numVotes DESC, tconst)
QUALIFY row_number() OVER best <= 10
