SELECT transaction_id, creation_date, strftime(creation_date, '%d/%m/%Y') AS DAY_TEXT FROM bill_txn
