-- The requests of clients who have been dormant since the middle of September 2025.
WITH recent AS (SELECT * FROM log_events WHERE sent_at >= TIMESTAMP '2025-09-16')
SELECT id, client_id
FROM needs
QUALIFY bool_and(
    id IN (SELECT id FROM log_events)
    AND id NOT IN (SELECT id FROM recent)
    AND client_id NOT IN (SELECT client_id FROM recent)
) OVER (PARTITION BY client_id)
