WITH gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY client_id ORDER BY sent_at) AS gap
    FROM log_events
),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY client_id ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT client_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_events,
       count(DISTINCT id) AS n_ids
FROM bursts
GROUP BY client_id, burst
HAVING count(*) > 5
