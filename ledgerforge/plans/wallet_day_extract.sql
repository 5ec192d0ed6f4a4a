WITH $with_views
SELECT * EXCLUDE (RUN_DAY, tx_day) FROM wallet_extract_all WHERE RUN_DAY = $run_day
