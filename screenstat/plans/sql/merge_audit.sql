-- needs: titles
SELECT
  (SELECT count(*) FROM basics_clean)::BIGINT AS rows_after_clean_basics,
  (SELECT count(*) FROM ratings_clean)::BIGINT AS rows_after_clean_ratings,
  0::BIGINT AS rows_dropped_sparse,
  (SELECT count(*) FROM titles)::BIGINT AS rows_after_merge,
  'left' AS join_type,
  0::INTEGER AS max_missing_fields
