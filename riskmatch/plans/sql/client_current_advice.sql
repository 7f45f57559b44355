SELECT client_id, id, score AS risk_propensity, n_products,
       (SELECT first(product_id ORDER BY risk DESC, product_id) FROM products p
        WHERE (p.income = c.income_investment OR p.accumulation = c.accumulation_investment)
          AND p.risk <= c.score) AS best_product_id
FROM counted c
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY id DESC) = 1
