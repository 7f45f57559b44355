SELECT id, client_id, score AS risk_propensity FROM scored
