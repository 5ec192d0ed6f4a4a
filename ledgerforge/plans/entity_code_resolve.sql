SELECT ABAN8, COALESCE(NULLIF(trim(upper(ABALKY), ' '), ''), NULLIF(trim(upper(ABALPH), ' '), '')) AS CODE_ENTITE FROM address_book
