-- needs: titles
-- One titles row per id.
catalogue AS (
  SELECT * FROM titles
  QUALIFY row_number() OVER (
    PARTITION BY tconst
    ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST, primaryTitle NULLS LAST, titleType NULLS LAST,
             originalTitle NULLS LAST, isAdult NULLS LAST, startYear NULLS LAST, endYear NULLS LAST,
             runtimeMinutes NULLS LAST, genres NULLS LAST) = 1
)
