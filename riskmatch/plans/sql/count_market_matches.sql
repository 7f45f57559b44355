SELECT id, score AS risk_propensity,
       (SELECT count(*) FROM market p
        WHERE (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
          AND p.risk <= s.score) AS n_products
FROM scored s
