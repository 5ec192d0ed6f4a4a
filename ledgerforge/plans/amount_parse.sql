WITH $with_views
SELECT MONTANT_TTC, MONTANT_HT, ttc_v AS TTC_VALUE, ht_v AS HT_VALUE FROM billing_dated
