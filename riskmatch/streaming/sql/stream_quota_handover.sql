SELECT seq, id, client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY is_streamed, seq)::INTEGER AS slot
FROM (SELECT * EXCLUDE (slot), sent_at >= TIMESTAMP '2025-09-16' AS is_streamed FROM log_events)
QUALIFY slot <= 5 AND is_streamed
