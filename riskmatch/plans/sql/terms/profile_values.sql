-- Each request's eight profile values, with what is wrong with them, if anything.
SELECT *, CASE WHEN value IS NULL THEN 'missing'
               WHEN NOT isfinite(value) THEN 'not_finite'
               WHEN name = 'income' AND value < 0 THEN 'out_of_domain'
               WHEN name = 'wealth' AND value <= 0 THEN 'out_of_domain' END AS fault
FROM (
    SELECT id, client_id, unnest(range(8)) AS position,
           unnest(['age', 'gender', 'family_members', 'financial_education', 'income', 'wealth',
                   'income_investment', 'accumulation_investment']) AS name,
           unnest([age, gender, family_members, financial_education, income, wealth,
                   income_investment, accumulation_investment]) AS value
    FROM needs
)
