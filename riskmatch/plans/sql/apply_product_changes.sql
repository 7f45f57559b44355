SELECT * FROM changed_products
