WITH r AS (SELECT DISTINCT TRANSACTION_ID, SENDER_MSISDN, TRANSACTION_DATE_TIME FROM wallet_txn
           WHERE RECEIVER_MSISDN = $merchant AND SENDER_MSISDN IS NOT NULL)
SELECT SENDER_MSISDN, TRANSACTION_ID, TRANSACTION_DATE_TIME,
       lag(TRANSACTION_ID) OVER w AS PREV_TRANSACTION_ID,
       CAST((epoch_us(TRANSACTION_DATE_TIME) - epoch_us(lag(TRANSACTION_DATE_TIME) OVER w)) // 1000000 AS BIGINT) AS GAP_SECONDS
FROM r WINDOW w AS (PARTITION BY SENDER_MSISDN ORDER BY TRANSACTION_DATE_TIME, TRANSACTION_ID)
