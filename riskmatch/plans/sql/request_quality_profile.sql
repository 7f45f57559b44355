WITH names AS (
    SELECT unnest(['age', 'gender', 'family_members', 'financial_education', 'risk_propensity',
                   'income', 'wealth', 'income_investment', 'accumulation_investment',
                   'financial_status']) AS column_name,
           unnest(range(10)) AS position
),
cells AS (
    SELECT id, unnest(range(10)) AS position,
           unnest([age, gender, family_members, financial_education, risk_propensity, income,
                   wealth, income_investment, accumulation_investment, financial_status]) AS value
    FROM needs
)
SELECT column_name, count(id) - count(value) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite, count(finite) AS n_finite,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_pop(finite) AS stddev_value
FROM names
LEFT JOIN (SELECT *, if(isfinite(value), value, NULL) AS finite FROM cells) USING (position)
GROUP BY column_name
