SELECT s.id, s.client_id, s.stored_risk, s.score AS model_risk, count(*) AS n_too_risky
FROM scored s
JOIN products p
  ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
 AND p.risk <= s.stored_risk AND p.risk > s.score
-- DuckDB may skip a range check on the strength of Parquet statistics, which ignore NaN.
WHERE s.stored_risk BETWEEN 0 AND 1 AND NOT isnan(s.stored_risk)
GROUP BY ALL
