WITH shocked AS (SELECT * FROM live_counts WHERE source IN ('needs', 'shock'))
SELECT drop_percent, count(s.id) AS n_requests, avg(s.score) AS mean_risk,
       avg(s.n_products) AS mean_products, count(*) FILTER (s.n_products = 0) AS n_unserved,
       count(*) FILTER (s.n_products < c.n_products) AS n_fewer
FROM (SELECT unnest([0, 10, 30, 50]) AS drop_percent)
LEFT JOIN shocked s USING (drop_percent)
LEFT JOIN counted c ON c.id = s.id
GROUP BY drop_percent
