SELECT DATE_VENTE,
       CASE WHEN regexp_full_match(DATE_VENTE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             AND try_strptime(DATE_VENTE, '%d/%m/%Y') IS NOT NULL
             AND CAST(substr(DATE_VENTE, 7, 4) AS INTEGER) >= 1
            THEN substr(DATE_VENTE, 7, 4) || substr(DATE_VENTE, 4, 2) || substr(DATE_VENTE, 1, 2) END AS DATE_NORM
FROM billing_export
