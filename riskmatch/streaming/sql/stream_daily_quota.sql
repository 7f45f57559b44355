SELECT seq, id, client_id, sent_at::DATE AS sent_on,
       row_number() OVER (PARTITION BY client_id, sent_at::DATE ORDER BY seq)::INTEGER AS slot
FROM (SELECT * EXCLUDE (slot) FROM log_events)
QUALIFY slot <= 5
