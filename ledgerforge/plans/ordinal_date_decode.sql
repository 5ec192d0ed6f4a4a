SELECT SDDOCO, SDLNID, SDTRDJ, d AS DATE_TRDJ, strftime(d, '%Y%m%d') AS DATE_VENTE
FROM (SELECT *, CASE WHEN SDTRDJ > 0 AND SDTRDJ % 1000 >= 1
                      AND SDTRDJ % 1000 <= dayofyear(make_date(1900 + SDTRDJ // 1000, 12, 31))
                     THEN make_date(1900 + SDTRDJ // 1000, 1, 1) + CAST(SDTRDJ % 1000 - 1 AS INTEGER) END AS d
      FROM order_lines)
