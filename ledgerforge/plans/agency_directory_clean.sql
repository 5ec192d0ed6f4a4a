WITH $with_views
SELECT * FROM clean_agencies
