SELECT id, client_id, lag(id) OVER history AS previous_id, lag(score) OVER history AS previous_risk,
       score AS risk_propensity
FROM scored
WINDOW history AS (PARTITION BY client_id ORDER BY id)
QUALIFY score - previous_risk >= 0.15::DOUBLE
