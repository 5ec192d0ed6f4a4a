SELECT TRANSACTION_ID, TRANSACTION_AMOUNT, CAST(round(TRANSACTION_AMOUNT / CAST(1.18 AS DECIMAL(3,2)), 0) AS DECIMAL(18,2)) AS MONTANT_HT FROM wallet_txn
