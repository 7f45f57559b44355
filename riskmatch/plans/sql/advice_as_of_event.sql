SELECT a.id, a.sent_at, a.score AS risk_propensity, count(p.product_id) AS n_products
FROM advised a
LEFT JOIN offers_at_event p
  ON p.id = a.id
 AND (p.income = a.income_investment OR p.accumulation = a.accumulation_investment)
 AND p.risk <= a.score
GROUP BY ALL
