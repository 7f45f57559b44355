SELECT m.model_name, count(s.id) AS n_requests, avg(score - stored_risk) AS bias,
       avg(abs(score - stored_risk)) AS mae, sqrt(avg((score - stored_risk) ** 2)) AS rmse,
       if(min(stored_risk) < max(stored_risk),
          1 - avg((score - stored_risk) ** 2) / var_pop(stored_risk), NULL) AS r2
FROM risk_models m
-- DuckDB may skip a range check on the strength of Parquet statistics, which ignore NaN.
LEFT JOIN model_scores s
  ON s.model_name = m.model_name AND s.stored_risk BETWEEN 0 AND 1 AND NOT isnan(s.stored_risk)
GROUP BY m.model_name
