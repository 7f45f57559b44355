SELECT sent_at::DATE AS sent_on, count(*) AS n_requests,
       count(*) FILTER (n_products = 0) AS n_unserved,
       sum(n_products)::BIGINT AS total_products, avg(score) AS mean_risk
FROM advice
GROUP BY ALL
