-- needs: enriched
SELECT crawl_id, genre, title_count, mean_rating, mean_votes FROM structure
QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY title_count DESC, genre) <= 15
