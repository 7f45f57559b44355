WITH cells AS (
    SELECT source = 'needs' AS is_old, unnest(range(9)) AS slot, unnest(scaled) AS z
    FROM scaled_inputs
    WHERE source IN ('needs', 'forms') AND model_name = 'live'
),
bins AS (
    SELECT slots.slot, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news,
           sum(z) FILTER (is_old) AS old_total, sum(z) FILTER (NOT is_old) AS new_total
    FROM range(9) slots(slot)
    JOIN range(9) edges(bin) ON true
    LEFT JOIN cells
      ON cells.slot = slots.slot
     AND (bin = 0 OR z >= bin / 2 - 2.25) AND (bin = 8 OR z < bin / 2 - 1.75)
    GROUP BY slots.slot, bin
),
shares AS (
    SELECT *, (olds + 0.5) / (sum(olds) OVER (PARTITION BY slot) + 4.5) AS old_share,
           (news + 0.5) / (sum(news) OVER (PARTITION BY slot) + 4.5) AS new_share
    FROM bins
)
SELECT slot::INTEGER AS slot, sum(olds)::BIGINT AS n_old, sum(news)::BIGINT AS n_new,
       sum(old_total) / sum(olds) AS old_mean, sum(new_total) / sum(news) AS new_mean,
       sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares
GROUP BY slot
