WITH $with_views
SELECT FEED, DATE_VENTE, RESPONSABLE_VENTE, count(*) AS ROWS, CAST(sum(MONTANT_TTC) AS BIGINT) AS GROSS
FROM history GROUP BY 1, 2, 3
