SELECT * FROM bill_txn WHERE creation_date >= CAST($run_day AS TIMESTAMP) AND creation_date < CAST($run_day AS TIMESTAMP) + INTERVAL 1 DAY
