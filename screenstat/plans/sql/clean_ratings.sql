-- needs: titles
SELECT tconst, averageRating, numVotes FROM ratings_clean
