SELECT id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY id)::INTEGER AS slot
FROM needs
QUALIFY slot <= 5
