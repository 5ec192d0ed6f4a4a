SELECT *, count(*) AS COPIES FROM order_lines GROUP BY ALL HAVING count(*) > 1
