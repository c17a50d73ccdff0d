-- needs: enriched
SELECT * FROM flagged
