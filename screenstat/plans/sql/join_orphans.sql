-- needs: titles
WITH b AS (SELECT tconst, count(*) AS n FROM basics_clean GROUP BY tconst),
r AS (SELECT tconst, count(*) AS n FROM ratings_clean GROUP BY tconst)
SELECT coalesce(b.tconst, r.tconst) AS tconst,
       CASE WHEN r.tconst IS NULL THEN 'basics_only' ELSE 'ratings_only' END AS side,
       coalesce(b.n, r.n)::BIGINT AS lines
FROM b FULL OUTER JOIN r ON b.tconst = r.tconst
WHERE b.tconst IS NULL OR r.tconst IS NULL
