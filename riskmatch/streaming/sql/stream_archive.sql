SELECT sent_at::DATE AS sent_on, count(*) AS n_records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM notifications
GROUP BY ALL
