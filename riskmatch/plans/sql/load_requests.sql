SELECT id, age, gender, family_members, financial_education, NULL::DOUBLE AS risk_propensity,
       income, wealth, income_investment, accumulation_investment, 0::DOUBLE AS financial_status,
       client_id
FROM loaded_forms
