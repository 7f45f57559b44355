WITH move AS (
    SELECT min(seq) AS next_seq FROM notifications WHERE sent_at >= TIMESTAMP '2025-09-16'
)
SELECT client_id,
       (count(*) FILTER (next_seq IS NULL OR seq < next_seq))::INTEGER AS carried,
       coalesce(list(seq ORDER BY seq) FILTER (seq >= next_seq), []) AS new_seqs,
       count(*)::INTEGER AS used
FROM admitted, move
GROUP BY client_id
