WITH $with_views
SELECT DATE_VENTE, date_norm AS DATE_NORM FROM billing_checked
