SELECT id, seq, client_id, financial_status, score AS risk_propensity, n_products,
       (SELECT coalesce(list(product_id ORDER BY product_id), []) FROM products p
        WHERE (p.income = a.income_investment OR p.accumulation = a.accumulation_investment)
          AND p.risk <= a.score) AS product_ids
FROM advice a
