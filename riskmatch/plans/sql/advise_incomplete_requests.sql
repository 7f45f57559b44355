SELECT id, c.client_id, filled_columns, score AS risk_propensity, n_products
FROM completed_profiles c
LEFT JOIN (SELECT * FROM live_counts WHERE source = 'completed') USING (id)
