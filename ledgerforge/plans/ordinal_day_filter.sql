SELECT * FROM order_lines WHERE SDADDJ = (year($run_day) - 1900) * 1000 + dayofyear($run_day)
