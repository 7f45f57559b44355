SELECT id, seq, client_id, financial_status, score AS risk_propensity, n_products FROM advice
WHERE seq NOT IN (SELECT seq FROM erased_events)
