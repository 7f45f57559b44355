SELECT n.* REPLACE (coalesce(a.score, n.risk_propensity) AS risk_propensity,
                    coalesce(a.financial_status, n.financial_status) AS financial_status),
       (a.id IS NOT NULL)::BIGINT AS n_reports
FROM needs n LEFT JOIN advised a ON a.id = n.id
