SELECT id, client_id, previous_mark
FROM needs, (SELECT max(id) AS previous_mark FROM needs WHERE id IN (SELECT id FROM log_events))
WHERE previous_mark IS NULL OR id > previous_mark
