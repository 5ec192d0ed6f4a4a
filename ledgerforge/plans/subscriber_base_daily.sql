WITH renewals AS (
    SELECT DISTINCT regexp_replace(trim(SENDER_MSISDN, ' '), '^\+99', '0') AS phone, TRANSACTION_DATE_TIME::DATE AS day
    FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant AND TRANSACTION_AMOUNT > 0 AND SENDER_MSISDN IS NOT NULL
),
covered AS (SELECT DISTINCT phone, day + CAST(i AS INT) AS day FROM renewals, range(30) t(i)),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM renewals), (SELECT max(day) FROM renewals), INTERVAL 1 DAY))::DATE AS day),
firsts AS (SELECT phone, min(day) AS day FROM covered GROUP BY 1),
changes AS (
    SELECT c.day, count(*) AS active, count(*) FILTER (WHERE c.day = f.day) AS joined,
           count(*) FILTER (WHERE c.day > f.day AND p.phone IS NULL) AS returned
    FROM covered c JOIN firsts f USING (phone) LEFT JOIN covered p ON p.phone = c.phone AND p.day = c.day - 1 GROUP BY 1
),
lapses AS (
    SELECT p.day + 1 AS day, count(*) AS lapsed FROM covered p LEFT JOIN covered c ON c.phone = p.phone AND c.day = p.day + 1
    WHERE c.phone IS NULL GROUP BY 1
)
SELECT d.day AS DAY, coalesce(active, 0) AS ACTIVE, coalesce(joined, 0) AS JOINED, coalesce(returned, 0) AS RETURNED, coalesce(lapsed, 0) AS LAPSED
FROM days d LEFT JOIN changes USING (day) LEFT JOIN lapses USING (day)
