SELECT time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(6 * shifts) AS window_start,
       count(*) AS n_requests, avg(score) AS mean_risk, stddev_pop(score) AS stddev_risk,
       min(score) AS min_risk, max(score) AS max_risk
FROM advised, range(4) overlaps_with(shifts)
GROUP BY ALL
