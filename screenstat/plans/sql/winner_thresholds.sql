-- needs: enriched
SELECT crawl_id, rating_p75, votes_p75 FROM thresholds
