-- needs: titles
-- Titles with runtime and rating, with the market runtime bin (null when out of range).
runtime_bins(ord, runtime_bin) AS (
  VALUES (0, '0-60'), (1, '61-90'), (2, '91-120'), (3, '121-150'), (4, '151-180'), (5, '181-240'), (6, '241+')
),
runtime_rows AS (
  SELECT averageRating, numVotes, coalesce(numVotes, 0) >= 1000 AS hc,
    CASE WHEN runtimeMinutes >= 0 AND runtimeMinutes <= 60 THEN '0-60'
         WHEN runtimeMinutes > 60 AND runtimeMinutes <= 90 THEN '61-90'
         WHEN runtimeMinutes > 90 AND runtimeMinutes <= 120 THEN '91-120'
         WHEN runtimeMinutes > 120 AND runtimeMinutes <= 150 THEN '121-150'
         WHEN runtimeMinutes > 150 AND runtimeMinutes <= 180 THEN '151-180'
         WHEN runtimeMinutes > 180 AND runtimeMinutes <= 240 THEN '181-240'
         WHEN runtimeMinutes > 240 AND runtimeMinutes <= 9999 THEN '241+' END AS bin
  FROM titles
  WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL
)
