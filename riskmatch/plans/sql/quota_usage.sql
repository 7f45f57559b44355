SELECT e.client_id, count(*) AS n_events, count(*) FILTER (slot <= 5) AS n_admitted,
       count(*) FILTER (slot > 5) AS n_dropped,
       count(*) FILTER (slot <= 5) - count(DISTINCT p.id) FILTER (slot <= 5) AS n_wasted,
       max(sent_at) FILTER (slot = 5) AS exhausted_at
FROM log_events e LEFT JOIN profile_inputs p ON p.id = e.id AND p.source = 'needs'
GROUP BY ALL
