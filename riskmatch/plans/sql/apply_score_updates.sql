SELECT n.* REPLACE (coalesce(o.risk_propensity, n.risk_propensity) AS risk_propensity,
                    coalesce(o.financial_status, n.financial_status) AS financial_status)
FROM needs n
LEFT JOIN (SELECT * FROM outside_scores
           WHERE isfinite(risk_propensity) AND isfinite(financial_status)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, update_no DESC) = 1
) o ON o.id = n.id
