SELECT delay_minutes, count(seq) AS n_records,
       count(*) FILTER (lateness > to_minutes(delay_minutes)) AS n_late
FROM (SELECT unnest([0, 1, 10, 60, 360, 1440, 10080]) AS delay_minutes)
LEFT JOIN (SELECT seq, max(sent_at) OVER (ORDER BY seq) - sent_at AS lateness
           FROM notifications) ON true
GROUP BY delay_minutes
