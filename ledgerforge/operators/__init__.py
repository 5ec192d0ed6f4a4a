"""Table operations: filters, joins, ledger shaping, data-quality reports and analytics."""
