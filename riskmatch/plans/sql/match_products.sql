SELECT n.id, p.product_id, p.risk AS product_risk
FROM needs n
JOIN products p
  ON (p.income = n.income_investment OR p.accumulation = n.accumulation_investment)
 AND p.risk <= n.risk_propensity
-- DuckDB may skip a range check on the strength of Parquet statistics, which ignore NaN.
WHERE n.risk_propensity BETWEEN 0 AND 1 AND NOT isnan(n.risk_propensity)
