-- Everything that the live model can score, with its number of suitable products.
SELECT s.*,
       (SELECT count(*) FROM products p
        WHERE (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
          AND p.risk <= s.score) AS n_products
FROM network_outputs s
WHERE model_name = 'live' AND neutral_slot IS NULL
