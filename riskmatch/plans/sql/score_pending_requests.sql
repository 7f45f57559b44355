SELECT n.id, coalesce(s.score, n.risk_propensity) AS risk_propensity,
       coalesce(s.financial_status, n.financial_status) AS financial_status,
       s.id IS NOT NULL AS updated
FROM needs n LEFT JOIN scored s ON s.id = n.id AND s.stored_risk IS NULL
