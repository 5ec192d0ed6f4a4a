SELECT CASE WHEN RECEIVER_MSISDN = $merchant THEN 'merchant' ELSE 'other' END AS RECEIVER_CLASS,
       CAST(PARTITION_DAY - CAST(TRANSACTION_DATE_TIME AS DATE) AS INTEGER) AS LAG_DAYS,
       count(*) AS ROWS, CAST(sum(TRANSACTION_AMOUNT) AS DECIMAL(38,2)) AS AMOUNT
FROM wallet_txn GROUP BY 1, 2
