SELECT seq, id, client_id, slot AS slot_by_arrival,
       row_number() OVER (PARTITION BY client_id ORDER BY sent_at, seq) AS slot_by_time
FROM log_events
QUALIFY (slot_by_arrival <= 5) != (slot_by_time <= 5)
