SELECT id, seq, client_id, financial_status, score AS risk_propensity, n_products FROM advice
