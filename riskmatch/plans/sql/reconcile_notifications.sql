SELECT *, CASE WHEN client_id IS NULL THEN 'unknown'
               WHEN n_events = 0 THEN 'missed'
               WHEN n_wrong_client > 0 THEN 'wrong_client'
               WHEN n_events > 1 THEN 'repeated'
               ELSE 'ok' END AS status
FROM (SELECT id, n.client_id, count(e.seq) AS n_events,
             count(*) FILTER (e.client_id != n.client_id) AS n_wrong_client
      FROM needs n FULL JOIN log_events e USING (id)
      GROUP BY ALL)
