WITH banded AS (
    SELECT id, model_name, least(greatest(floor(10 * score), 0), 9)::INTEGER AS band,
           (SELECT count(*) FROM products p
            WHERE (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
              AND p.risk <= s.score) AS n_products
    FROM model_scores s
)
SELECT l.band AS live_band, c.band AS candidate_band, count(*) AS n_requests,
       sum(l.n_products)::BIGINT AS live_products, sum(c.n_products)::BIGINT AS candidate_products,
       count(*) FILTER (l.n_products > 0 AND c.n_products = 0) AS n_newly_unserved
FROM banded l JOIN banded c USING (id)
WHERE l.model_name = 'live' AND c.model_name = 'candidate'
GROUP BY ALL
