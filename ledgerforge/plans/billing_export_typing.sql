WITH $with_views
SELECT * FROM billing_typed_all
