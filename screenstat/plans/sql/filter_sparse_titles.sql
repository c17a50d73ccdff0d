-- needs: titles
SELECT * FROM titles
WHERE (tconst IS NULL)::INT + (titleType IS NULL)::INT + (primaryTitle IS NULL)::INT + (originalTitle IS NULL)::INT
    + (isAdult IS NULL)::INT + (startYear IS NULL)::INT + (endYear IS NULL)::INT + (runtimeMinutes IS NULL)::INT
    + (genres IS NULL)::INT + (averageRating IS NULL)::INT + (numVotes IS NULL)::INT <= 2
