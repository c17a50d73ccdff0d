-- needs: lists
SELECT crawl_id, rank, tconst, title, titleType, year AS startYear, runtimeMinutes, genres, averageRating, numVotes,
       title_url, CAST(floor(year / 10) * 10 AS INTEGER) AS decade
FROM lists
