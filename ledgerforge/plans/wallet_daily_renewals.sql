SELECT CAST(TRANSACTION_DATE_TIME AS DATE) AS DAY, count(*) AS ROWS,
       CAST(sum(TRANSACTION_AMOUNT) AS DECIMAL(38,2)) AS AMOUNT, count(DISTINCT SENDER_MSISDN) AS SENDERS
FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant GROUP BY 1
