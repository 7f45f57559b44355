SELECT quota::INTEGER AS quota, count(*) FILTER (slot <= quota) AS n_admitted,
       count(*) FILTER (slot > quota) AS n_dropped,
       count(DISTINCT e.client_id) FILTER (slot > quota) AS n_capped_clients,
       count(DISTINCT n.id) FILTER (slot <= quota) AS n_requests
FROM range(1, 21) quotas(quota)
LEFT JOIN log_events e ON true
LEFT JOIN needs n ON n.id = e.id
GROUP BY quota
