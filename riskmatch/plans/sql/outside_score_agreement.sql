WITH compared AS (
    SELECT c.score, c.n_products, o.risk_propensity - c.score AS gap,
           (SELECT count(*) FROM products p
            WHERE (p.income = c.income_investment OR p.accumulation = c.accumulation_investment)
              AND p.risk <= o.risk_propensity) AS n_outside
    FROM counted c
    JOIN (SELECT * FROM outside_scores
          WHERE isfinite(risk_propensity)
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, update_no DESC) = 1
    ) o USING (id)
)
SELECT least(greatest(floor(10 * score), 0), 9)::INTEGER AS band, count(*) AS n_requests,
       avg(gap) AS mean_gap, avg(abs(gap)) AS mean_absolute_gap,
       count(*) FILTER (n_outside != n_products) AS n_advised_differently
FROM compared
GROUP BY ALL
