SELECT client_id, count(*) OVER (PARTITION BY client_id) AS n_advised, seq, id,
       score AS risk_propensity, n_products
FROM advice
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq DESC) = 1
