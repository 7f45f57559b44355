SELECT p.product_id, count(a.id) AS n_advised, max(a.sent_at) AS last_sent_at
FROM products p
LEFT JOIN advised a
  ON (p.income = a.income_investment OR p.accumulation = a.accumulation_investment)
 AND p.risk <= a.score
GROUP BY ALL
