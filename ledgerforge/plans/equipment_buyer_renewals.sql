WITH $with_views,
buyers AS (SELECT regexp_replace(trim(CONTACT_CLIENT, ' '), '^[+]99', '0') AS s, count(*) AS n, min(strptime(DATE_VENTE, '%Y%m%d'))::DATE AS d
           FROM billing_typed_all WHERE ACTION = 'VENTE' AND DATE_VENTE >= '1900' AND trim(CONTACT_CLIENT, ' ') NOT IN ('', 'NA') GROUP BY 1),
paid AS (SELECT DISTINCT TRANSACTION_ID, regexp_replace(trim(SENDER_MSISDN, ' '), '^[+]99', '0') AS p, TRANSACTION_DATE_TIME::DATE AS day, TRANSACTION_AMOUNT AS a
         FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant AND TRANSACTION_AMOUNT > 0)
SELECT s AS SUBSCRIBER, n AS SALES, d AS FIRST_SALE, count(day) AS RENEWALS, sum(a) AS AMOUNT, min(day) AS FIRST_RENEWAL, CAST(min(day) - d AS INTEGER) AS DAYS
FROM buyers LEFT JOIN paid ON p = s AND day >= d GROUP BY s, n, d
