-- needs: rated_tokens
SELECT genre, averageRating FROM rated_tokens
