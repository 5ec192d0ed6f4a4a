WITH $with_views
SELECT * FROM daily_channel
