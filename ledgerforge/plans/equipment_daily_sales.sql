WITH $with_views
SELECT DATE_VENTE, CODE_EQUIPEMENT, count(*) AS LINES, CAST(sum(MONTANT_TTC) AS DECIMAL(38,2)) AS GROSS,
       CAST(sum(MONTANT_HT) AS DECIMAL(38,2)) AS NET
FROM order_extract_all GROUP BY 1, 2
