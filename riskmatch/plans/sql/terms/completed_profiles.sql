-- The requests with faulty values, each replaced by the lower median of its column's sound ones.
WITH typical AS (
    SELECT name, list(value ORDER BY value)[(count(*) + 1) // 2] AS fill_value
    FROM profile_values WHERE fault IS NULL GROUP BY name
),
filled AS (
    SELECT id, client_id, list(if(fault IS NULL, value, fill_value) ORDER BY position) AS v,
           list(name ORDER BY position) FILTER (fault IS NOT NULL) AS filled_columns
    FROM profile_values LEFT JOIN typical USING (name)
    GROUP BY id, client_id
    HAVING count(fault) > 0
)
SELECT id, client_id, filled_columns, v[1]::INTEGER AS age, v[2]::INTEGER AS gender,
       v[3]::INTEGER AS family_members, v[4] AS financial_education, v[5] AS income, v[6] AS wealth,
       v[7]::INTEGER AS income_investment, v[8]::INTEGER AS accumulation_investment
FROM filled
