SELECT TRANSACTION_ID, count(*) AS COPIES,
       count(DISTINCT (TRANSACTION_DATE_TIME, TRANSACTION_AMOUNT, RECEIVER_MSISDN, SENDER_MSISDN, PARTITION_DAY)) AS VARIANTS,
       min(PARTITION_DAY) AS FIRST_PARTITION, max(PARTITION_DAY) AS LAST_PARTITION
FROM wallet_txn GROUP BY 1 HAVING count(*) > 1
