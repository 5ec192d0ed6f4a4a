WITH $with_views
SELECT * EXCLUDE (RUN_DAY) FROM wallet_ledger_all WHERE RUN_DAY = $run_day
