WITH $with_views
SELECT DATE_VENTE, CANAL, TYPE_CANAL, GROUPEMENT, CODE_ENTITE, LIBELLE_ENTITE, MODE_ACCES, ACTION, CODE_EQUIPEMENT,
       LIBELLE_EQUIPEMENT,
       CASE WHEN isnan(MONTANT_TTC) OR isinf(MONTANT_TTC) OR MONTANT_TTC >= 9.223372036854775808e18
                 OR MONTANT_TTC < -9.223372036854775808e18 THEN NULL ELSE CAST(trunc(MONTANT_TTC) AS BIGINT) END AS MONTANT_TTC,
       CASE WHEN isnan(MONTANT_HT) OR isinf(MONTANT_HT) OR MONTANT_HT >= 9.223372036854775808e18
                 OR MONTANT_HT < -9.223372036854775808e18 THEN NULL ELSE CAST(trunc(MONTANT_HT) AS BIGINT) END AS MONTANT_HT,
       RESPONSABLE_VENTE, CONTACT_CLIENT, LONGITUDE, LATITUDE, UA, DEPARTEMENT, ZONE, REGION, DISTRICT,
       ZONE_COMMERCIALE, REGION_OCI
FROM billing_ledger_all
