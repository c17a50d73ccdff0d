-- needs: enriched
SELECT * FROM enriched
