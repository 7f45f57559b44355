SELECT s.id, s.score AS risk_propensity, list(n.score ORDER BY n.neutral_slot) AS score_without,
       first(n.neutral_slot ORDER BY abs(n.score - s.score) DESC, n.neutral_slot) AS main_slot
FROM scored s JOIN network_outputs n USING (id)
WHERE n.source = 'needs' AND n.model_name = 'live' AND n.neutral_slot IS NOT NULL
GROUP BY ALL
