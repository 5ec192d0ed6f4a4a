SELECT * FROM wallet_txn WHERE RECEIVER_MSISDN = $merchant
