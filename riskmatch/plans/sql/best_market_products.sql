SELECT s.id,
       row_number() OVER (PARTITION BY s.id ORDER BY p.risk DESC, p.product_id)::INTEGER AS place,
       p.product_id, p.risk AS product_risk
FROM scored s
JOIN market p
  ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
 AND p.risk <= s.score
QUALIFY place <= 3
