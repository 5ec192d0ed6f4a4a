WITH t AS (SELECT DISTINCT TRANSACTION_ID, SENDER_MSISDN AS s, date_trunc('month', TRANSACTION_DATE_TIME) AS m, TRANSACTION_AMOUNT AS a
           FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant AND SENDER_MSISDN IS NOT NULL),
f AS (SELECT s, min(m) AS c FROM t GROUP BY s),
sizes AS (SELECT c, count(*) AS n FROM f GROUP BY c),
months AS (SELECT c, n, unnest(generate_series(c, (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS m FROM sizes),
active AS (SELECT c, m, count(DISTINCT s) AS k, sum(a) AS a FROM t JOIN f USING (s) GROUP BY c, m)
SELECT strftime(c, '%Y%m') AS COHORT, strftime(m, '%Y%m') AS MONTH, CAST(datediff('month', c, m) AS INTEGER) AS AGE, n AS SIZE,
       COALESCE(k, 0) AS ACTIVE, COALESCE(k, 0) / n AS SHARE, COALESCE(a, 0) AS AMOUNT
FROM months LEFT JOIN active USING (c, m)
