-- The scorable profiles with their nine inputs.
SELECT source, drop_percent, id, client_id, age, gender,
       income_investment, accumulation_investment, risk_propensity AS stored_risk,
       financial_education * try(ln(wealth)) AS financial_status,
       [age, gender, family_members, financial_education,
        (pow(income, 0.3026418664067109::DOUBLE) - 1) / 0.3026418664067109::DOUBLE,
        (pow(wealth, 0.1336735055366279::DOUBLE) - 1) / 0.1336735055366279::DOUBLE,
        income_investment, accumulation_investment,
        financial_education * try(ln(wealth))] AS inputs
FROM profiles
WHERE age IS NOT NULL AND gender IS NOT NULL AND family_members IS NOT NULL
  AND income_investment IS NOT NULL AND accumulation_investment IS NOT NULL
  AND isfinite(financial_education) AND isfinite(income) AND isfinite(wealth)
  AND income >= 0 AND wealth > 0
