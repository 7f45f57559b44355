SELECT p.product_id, count(DISTINCT s.client_id) AS n_clients
FROM market p
LEFT JOIN scored s
  ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
 AND p.risk <= s.score
GROUP BY ALL
