SELECT floor(c.age / 10)::BIGINT * 10 AS age_band, c.gender, count(*) AS n_requests,
       avg(c.score) AS mean_risk, avg(s.score - c.score) AS mean_shift,
       count(*) FILTER (s.n_products > c.n_products) AS n_more_products,
       count(*) FILTER (s.n_products < c.n_products) AS n_fewer_products
FROM counted c JOIN live_counts s ON s.id = c.id AND s.source = 'swapped'
GROUP BY ALL
