WITH $with_views,
sales AS (
    SELECT regexp_replace(trim(CONTACT_CLIENT, ' '), '^\+99', '0') AS phone, strptime(DATE_VENTE, '%Y%m%d')::DATE AS day,
           nullif(trim(upper(CODE_ENTITE), ' '), '') AS code
    FROM billing_ledger_all
    WHERE ACTION = 'VENTE' AND DATE_VENTE >= '1900' AND trim(CONTACT_CLIENT, ' ') NOT IN ('', 'NA')
),
renewals AS (
    SELECT TRANSACTION_ID, min(regexp_replace(trim(SENDER_MSISDN, ' '), '^\+99', '0')) AS phone,
           min(TRANSACTION_DATE_TIME)::DATE AS day, min(TRANSACTION_AMOUNT) AS amount
    FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant AND TRANSACTION_AMOUNT > 0 GROUP BY 1
),
credited AS (
    SELECT r.*, (SELECT s.code FROM sales s WHERE s.phone = r.phone AND s.day <= r.day AND s.code IS NOT NULL ORDER BY s.day DESC, s.code LIMIT 1) AS code
    FROM renewals r
)
SELECT strftime(day, '%Y%m') AS MONTH, code AS CODE, count(DISTINCT phone) AS SUBSCRIBERS, count(*) AS RENEWALS, CAST(sum(amount) AS DECIMAL(38,2)) AS AMOUNT
FROM credited GROUP BY 1, 2
