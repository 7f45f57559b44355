WITH faults AS (
    SELECT id, position, name, fault FROM profile_values
    UNION ALL
    SELECT id, 8, 'financial_status', 'overflow'
    FROM needs WHERE NOT isfinite(financial_education * try(ln(wealth)))
    UNION ALL
    SELECT id, 9, 'risk_propensity', 'overflow'
    FROM scored WHERE len([x FOR x IN list_append(scaled, score) IF NOT isfinite(x)]) > 0
)
SELECT id, coalesce(arg_min(fault, position) FILTER (fault IS NOT NULL), 'ok') AS verdict,
       arg_min(name, position) FILTER (fault IS NOT NULL) AS bad_column
FROM faults
GROUP BY id
