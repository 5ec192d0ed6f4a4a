WITH d AS (SELECT DISTINCT SENDER_MSISDN, CAST(TRANSACTION_DATE_TIME AS DATE) AS DAY FROM wallet_txn
           WHERE RECEIVER_MSISDN = $merchant AND SENDER_MSISDN IS NOT NULL),
f AS (SELECT *, min(DAY) OVER (PARTITION BY SENDER_MSISDN) AS FIRST_DAY FROM d)
SELECT DAY, count(*) FILTER (WHERE DAY = FIRST_DAY) AS NEW_SENDERS, count(*) FILTER (WHERE DAY > FIRST_DAY) AS RETURNING_SENDERS
FROM f GROUP BY DAY
