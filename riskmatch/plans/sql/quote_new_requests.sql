SELECT f.form_no, f.client_id, s.score AS risk_propensity
FROM forms f LEFT JOIN scored_forms s ON s.id = f.form_no
