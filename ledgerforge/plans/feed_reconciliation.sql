WITH $with_views,
e AS (SELECT RUN_DAY, count(*) AS EXTRACT_ROWS FROM order_extract_all GROUP BY 1),
l AS (SELECT RUN_DAY, count(*) AS LEDGER_ROWS, count(*) FILTER (WHERE ZONE_COMMERCIALE IS NULL) AS UNMATCHED,
             CAST(sum(MONTANT_TTC) AS BIGINT) AS GROSS FROM orders_ledger_all GROUP BY 1)
SELECT e.RUN_DAY, e.EXTRACT_ROWS, l.LEDGER_ROWS, l.UNMATCHED, l.LEDGER_ROWS - e.EXTRACT_ROWS AS FANOUT, l.GROSS
FROM e JOIN l USING (RUN_DAY)
