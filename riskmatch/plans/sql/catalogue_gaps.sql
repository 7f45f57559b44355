SELECT income_investment, accumulation_investment, count(*) AS n_requests,
       count(*) FILTER (n_products = 0) AS n_unserved,
       (SELECT min(risk) FROM products p
        WHERE (p.income = c.income_investment OR p.accumulation = c.accumulation_investment)
          AND NOT isnan(risk)) AS lowest_risk,
       min(score) FILTER (n_products = 0) AS lowest_unserved_score
FROM counted c
GROUP BY income_investment, accumulation_investment
