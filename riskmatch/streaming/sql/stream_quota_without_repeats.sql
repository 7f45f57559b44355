SELECT seq, id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY seq)::INTEGER AS slot
FROM (SELECT * EXCLUDE (slot) FROM log_events
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
QUALIFY slot <= 5
