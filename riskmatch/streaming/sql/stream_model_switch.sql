SELECT e.id, e.seq, s.model_name, s.score AS risk_propensity,
       (SELECT count(*) FROM products p
        WHERE (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
          AND p.risk <= s.score) AS n_products
FROM advising_events e JOIN model_scores s USING (id)
WHERE s.model_name = if(e.sent_at < TIMESTAMP '2025-09-16', 'live', 'candidate')
