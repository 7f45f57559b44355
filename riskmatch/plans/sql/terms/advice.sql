-- The advised requests with their number of suitable products.
SELECT a.*,
       (SELECT count(*) FROM products p
        WHERE (p.income = a.income_investment OR p.accumulation = a.accumulation_investment)
          AND p.risk <= a.score) AS n_products
FROM advised a
