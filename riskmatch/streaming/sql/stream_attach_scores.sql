SELECT e.seq, e.id, e.sent_at, o.update_no, o.scored_at, o.risk_propensity
FROM log_events e
LEFT JOIN outside_scores o
  ON o.id = e.id AND o.scored_at BETWEEN e.sent_at AND e.sent_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY o.scored_at, o.update_no) = 1
