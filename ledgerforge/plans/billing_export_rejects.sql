WITH $with_views
SELECT DATE_VENTE, CODE_LIBELLE, LIBELLE_AGENCE, MODE_ACCES, ACTION, CODE_EQUIPEMENT, LIBELLE_EQUIPEMENT,
       MONTANT_TTC, MONTANT_HT, RESPONSABLE_VENTE, CONTACT_CLIENT,
       CASE WHEN date_norm IS NULL THEN 'date' WHEN ttc_v IS NULL THEN 'gross' ELSE 'net' END AS REASON
FROM billing_checked WHERE date_norm IS NULL OR ttc_v IS NULL OR ht_v IS NULL
