WITH b AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE tconst IS NULL OR tconst IN ('\N', '')) AS m0,
    count(*) FILTER (WHERE titleType IS NULL OR titleType IN ('\N', '')) AS m1,
    count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle IN ('\N', '')) AS m2,
    count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle IN ('\N', '')) AS m3,
    count(*) FILTER (WHERE isAdult IS NULL OR isAdult IN ('\N', '')) AS m4,
    count(*) FILTER (WHERE startYear IS NULL OR startYear IN ('\N', '')) AS m5,
    count(*) FILTER (WHERE endYear IS NULL OR endYear IN ('\N', '')) AS m6,
    count(*) FILTER (WHERE runtimeMinutes IS NULL OR runtimeMinutes IN ('\N', '')) AS m7,
    count(*) FILTER (WHERE genres IS NULL OR genres IN ('\N', '')) AS m8
  FROM title_basics
),
r AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE tconst IS NULL OR tconst IN ('\N', '')) AS m0,
    count(*) FILTER (WHERE averageRating IS NULL OR averageRating IN ('\N', '')) AS m1,
    count(*) FILTER (WHERE numVotes IS NULL OR numVotes IN ('\N', '')) AS m2
  FROM title_ratings
),
cells AS (
  SELECT 'basics' AS dump, c.column_name, b.n AS rows, 9 AS n_columns, c.missing
  FROM b, (VALUES ('tconst', 0), ('titleType', 1), ('primaryTitle', 2), ('originalTitle', 3), ('isAdult', 4),
                  ('startYear', 5), ('endYear', 6), ('runtimeMinutes', 7), ('genres', 8)) AS v(column_name, pos),
       LATERAL (SELECT v.column_name AS column_name,
                       [b.m0, b.m1, b.m2, b.m3, b.m4, b.m5, b.m6, b.m7, b.m8][v.pos + 1] AS missing) AS c
  UNION ALL
  SELECT 'ratings' AS dump, c.column_name, r.n AS rows, 3 AS n_columns, c.missing
  FROM r, (VALUES ('tconst', 0), ('averageRating', 1), ('numVotes', 2)) AS v(column_name, pos),
       LATERAL (SELECT v.column_name AS column_name, [r.m0, r.m1, r.m2][v.pos + 1] AS missing) AS c
)
SELECT dump, column_name, rows::BIGINT AS rows, n_columns::INTEGER AS n_columns,
       round_even(100.0 * missing / rows, 2) AS missing_pct
FROM cells
