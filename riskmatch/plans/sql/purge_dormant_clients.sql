SELECT table_name, row_key, count(*) AS n_rows
FROM (
    SELECT 'needs' AS table_name, id AS row_key
    FROM needs WHERE id NOT IN (SELECT id FROM dormant_requests)
    UNION ALL
    SELECT 'notifications', seq FROM notifications WHERE seq NOT IN (SELECT seq FROM erased_events)
    UNION ALL
    SELECT 'outside_scores', update_no
    FROM outside_scores WHERE id NOT IN (SELECT id FROM dormant_requests)
    UNION ALL
    SELECT 'spent_quota', client_id FROM erased_events
)
GROUP BY table_name, row_key
