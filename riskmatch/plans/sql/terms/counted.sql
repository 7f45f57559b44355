-- The scorable requests with their number of suitable products.
SELECT * FROM live_counts WHERE source = 'needs'
