WITH $with_views
SELECT MONTANT_TTC, MONTANT_HT,
       CASE WHEN isnan(MONTANT_TTC) OR isinf(MONTANT_TTC) OR MONTANT_TTC >= 9.223372036854775808e18
                 OR MONTANT_TTC < -9.223372036854775808e18 THEN NULL ELSE CAST(trunc(MONTANT_TTC) AS BIGINT) END AS TTC_WHOLE,
       CASE WHEN isnan(MONTANT_HT) OR isinf(MONTANT_HT) OR MONTANT_HT >= 9.223372036854775808e18
                 OR MONTANT_HT < -9.223372036854775808e18 THEN NULL ELSE CAST(trunc(MONTANT_HT) AS BIGINT) END AS HT_WHOLE
FROM billing_typed_all
