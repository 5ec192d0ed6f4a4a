WITH $with_views
SELECT FEED, MONTH, count(*) AS ROWS, count(*) FILTER (WHERE ZONE_COMMERCIALE IS NOT NULL) AS MATCHED_ROWS,
       CAST(sum(MONTANT_TTC) AS BIGINT) AS GROSS,
       CAST(sum(MONTANT_TTC) FILTER (WHERE ZONE_COMMERCIALE IS NOT NULL) AS BIGINT) AS MATCHED_GROSS,
       count(*) FILTER (WHERE ZONE_COMMERCIALE IS NOT NULL) / count(*) AS MATCH_RATE
FROM history_months GROUP BY 1, 2
