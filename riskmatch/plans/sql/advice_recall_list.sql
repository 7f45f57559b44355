SELECT a.id, a.client_id, p.product_id, if(c.product_id IS NULL, 'withdrawn', 'changed') AS cause
FROM advised a
JOIN offers_at_event p
  ON p.id = a.id
 AND (p.income = a.income_investment OR p.accumulation = a.accumulation_investment)
 AND p.risk <= a.score
LEFT JOIN changed_products c ON c.product_id = p.product_id
WHERE ((c.income = a.income_investment OR c.accumulation = a.accumulation_investment)
       AND c.risk <= a.score) IS NOT TRUE
