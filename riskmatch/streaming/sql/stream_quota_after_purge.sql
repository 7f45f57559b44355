SELECT seq, id, client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY is_kept, seq)::INTEGER AS slot
FROM (
    SELECT * EXCLUDE (slot), seq NOT IN (SELECT seq FROM erased_events) AS is_kept FROM log_events
)
QUALIFY slot <= 5 AND is_kept
