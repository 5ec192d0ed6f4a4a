WITH $with_views
SELECT * EXCLUDE (RUN_DAY) FROM orders_ledger_all WHERE RUN_DAY = $run_day
