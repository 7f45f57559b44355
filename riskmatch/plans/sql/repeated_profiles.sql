SELECT min(id) AS first_id, client_id, max(id) AS last_id, count(*) AS n_requests
FROM needs
GROUP BY client_id, age, gender, family_members, financial_education, income, wealth,
         income_investment, accumulation_investment
HAVING count(*) > 1
