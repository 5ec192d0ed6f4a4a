SELECT ABAN8, ABALPH, NULLIF(trim(upper(ABALPH), ' '), '') AS NAME_NORM FROM address_book
