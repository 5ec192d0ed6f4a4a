SELECT * FROM wallet_txn WHERE PARTITION_DAY = $run_day
