WITH $with_views
SELECT MONTH, CAST(RANK AS INTEGER) AS RANK, CODE, GROSS FROM (
  SELECT MONTH, CODE, GROSS, row_number() OVER (PARTITION BY MONTH ORDER BY GROSS DESC, encode(CODE)) AS RANK
  FROM outlet_month_gross) WHERE RANK <= 10
