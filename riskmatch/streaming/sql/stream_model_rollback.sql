WITH trial AS (
    SELECT min(seq) FILTER (sent_at >= TIMESTAMP '2025-09-11') AS out_seq,
           min(seq) FILTER (sent_at >= TIMESTAMP '2025-09-21') AS back_seq
    FROM notifications
),
given AS (
    SELECT e.seq, s.*
    FROM admitted e JOIN model_scores s ON s.id = e.id, trial
    WHERE s.model_name = if(seq >= out_seq AND (seq >= back_seq) IS NOT TRUE, 'candidate', 'live')
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY e.seq) = 1
)
SELECT g.id, g.seq, g.score AS first_risk,
       g.model_name = 'candidate' AND s.id IS NOT NULL AS corrected,
       (SELECT count(*) FROM products p
        WHERE (p.income = g.income_investment OR p.accumulation = g.accumulation_investment)
          AND p.risk <= coalesce(s.score, g.score)) AS n_products,
       coalesce(s.score, g.score) AS risk_propensity
FROM given g LEFT JOIN scored s ON s.id = g.id
