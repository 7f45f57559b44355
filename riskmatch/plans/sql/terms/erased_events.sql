-- The events that name a dormant client or one of their requests.
SELECT * FROM log_events
WHERE id IN (SELECT id FROM dormant_requests)
   OR client_id IN (SELECT client_id FROM dormant_requests)
