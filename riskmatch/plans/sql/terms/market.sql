-- The open market's products, each once.
SELECT DISTINCT ON (product_id) * FROM market_products
