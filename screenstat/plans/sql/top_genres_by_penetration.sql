-- needs: enriched
SELECT crawl_id, genre, top1000_count, full_count, penetration_ratio, top1000_share FROM penetration
QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY round(penetration_ratio, 9) DESC NULLS LAST, genre) <= 15
