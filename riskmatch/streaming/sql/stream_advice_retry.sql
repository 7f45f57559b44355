SELECT e.id, e.seq, e.client_id, d.financial_status, d.score AS risk_propensity, d.n_products
FROM advising_events e JOIN live_counts d ON d.id = e.id AND d.source = 'dump'
WHERE e.id NOT IN (SELECT id FROM scored)
