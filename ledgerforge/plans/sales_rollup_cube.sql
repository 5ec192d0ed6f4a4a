WITH $with_views
SELECT CAST(3 - (grouping(FEED) + grouping(CANAL) + grouping(MONTH)) AS INTEGER) AS LEVEL, FEED, CANAL, MONTH,
       count(*) AS ROWS, CAST(sum(MONTANT_TTC) AS BIGINT) AS GROSS
FROM history_months GROUP BY ROLLUP (FEED, CANAL, MONTH)
