WITH $with_views
SELECT * FROM wallet_ledger_all
