SELECT l.*, a.ABALKY, a.ABALPH, a.ABAT1 FROM order_lines l JOIN address_book a ON a.ABAN8 = l.SDAN8
