WITH editions AS (
    SELECT *, false AS is_new FROM products
    UNION ALL
    SELECT *, true FROM changed_products
),
matches AS (
    SELECT s.id, p.product_id, bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM scored s
    LEFT JOIN editions p
      ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
     AND p.risk <= s.score
    GROUP BY ALL
)
SELECT id, count(*) FILTER (in_old) AS n_before, count(*) FILTER (in_new) AS n_after,
       count(*) FILTER (in_new AND NOT in_old) AS n_gained,
       count(*) FILTER (in_old AND NOT in_new) AS n_lost
FROM matches
GROUP BY id
