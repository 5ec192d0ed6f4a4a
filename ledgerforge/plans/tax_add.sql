SELECT SDDOCO, SDLNID, SDAEXP, CAST(round(SDAEXP * CAST(1.18 AS DECIMAL(3,2)), 0) AS DECIMAL(18,2)) AS MONTANT_TTC FROM order_lines
