WITH $with_views
SELECT DATE_VENTE, CODE_ENTITE, LIBELLE_ENTITE, MODE_ACCES, ACTION, CODE_EQUIPEMENT, LIBELLE_EQUIPEMENT,
       MONTANT_TTC, MONTANT_HT, RESPONSABLE_VENTE, CONTACT_CLIENT
FROM order_extract_all WHERE RUN_DAY = $run_day
