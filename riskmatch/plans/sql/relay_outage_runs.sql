WITH flagged AS (SELECT id, client_id, id IN (SELECT id FROM log_events) AS announced FROM needs),
runs AS (SELECT *, sum(announced::INTEGER) OVER (ORDER BY id) AS run FROM flagged)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS n_missed,
       count(DISTINCT client_id) AS n_clients
FROM runs
WHERE NOT announced
GROUP BY run
HAVING count(*) >= 5
