-- The house catalogue after its change feed.
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM product_changes)
UNION ALL
SELECT product_id, product_name, income, accumulation, risk
FROM product_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_no DESC) = 1
    AND NOT withdrawn
