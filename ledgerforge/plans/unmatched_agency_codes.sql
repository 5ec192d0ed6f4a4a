WITH $with_views
SELECT FEED, trim(CODE_ENTITE, ' ') AS CODE, count(*) AS ROWS, min(DATE_VENTE) AS FIRST_DAY, max(DATE_VENTE) AS LAST_DAY
FROM history WHERE ZONE_COMMERCIALE IS NULL GROUP BY 1, 2
