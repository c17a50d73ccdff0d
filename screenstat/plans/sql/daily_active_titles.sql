SELECT CAST(observed_at AS DATE) AS day, count(DISTINCT tconst)::BIGINT AS titles_est
FROM rating_feed GROUP BY 1
