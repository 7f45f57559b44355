-- Each request beside its latest outside score, and the ids that have only one of the two.
SELECT id,
       CASE WHEN o.id IS NULL THEN 'request_only'
            WHEN n.id IS NULL THEN 'score_only'
            ELSE 'both' END AS side,
       n.client_id, n.risk_propensity AS stored_risk, o.update_no, o.risk_propensity AS outside_risk
FROM needs n
FULL JOIN (SELECT * FROM outside_scores
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, update_no DESC) = 1
) o USING (id)
