-- needs: lists
SELECT crawl_id, rank, tconst, title, titleType, year, runtimeMinutes, genres, averageRating, numVotes, title_url FROM lists
