SELECT p.product_id, count(s.id) AS n_requests, count(DISTINCT s.client_id) AS n_clients,
       avg(s.score) AS mean_risk
FROM products p
LEFT JOIN scored s
  ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
 AND p.risk <= s.score
GROUP BY ALL
