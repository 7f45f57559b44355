SELECT f.id, f.client_id, s.financial_status, s.score AS risk_propensity,
       (SELECT count(*) FROM products p
        WHERE (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
          AND p.risk <= s.score) AS n_products
FROM (SELECT * FROM loaded_forms
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY id) <= 5) f
JOIN scored_forms s ON s.id = f.form_no
