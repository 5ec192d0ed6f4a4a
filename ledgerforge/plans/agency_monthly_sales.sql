WITH $with_views
SELECT MONTH, trim(CODE_ENTITE, ' ') AS CODE, ZONE_COMMERCIALE, count(*) AS ROWS,
       CAST(sum(MONTANT_TTC) AS BIGINT) AS GROSS, CAST(sum(MONTANT_HT) AS BIGINT) AS NET
FROM history_months GROUP BY 1, 2, 3
