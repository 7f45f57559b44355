SELECT d.sent_at::DATE AS sent_on, count(*) AS n_records, count(e.seq) AS n_events,
       count(a.seq) AS n_admitted, count(n.id) AS n_found, count(c.id) AS n_scorable,
       count(*) FILTER (c.n_products > 0) AS n_served
FROM notifications d
LEFT JOIN log_events e ON e.seq = d.seq
LEFT JOIN admitted a ON a.seq = d.seq
LEFT JOIN needs n ON n.id = a.id
LEFT JOIN counted c ON c.id = a.id
GROUP BY ALL
