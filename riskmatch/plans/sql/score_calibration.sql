SELECT model_name, least(greatest(floor(10 * score), 0), 9)::INTEGER AS band,
       count(*) AS n_requests, avg(score) AS mean_score, avg(stored_risk) AS mean_label,
       count(*) FILTER (score - stored_risk > 0.1::DOUBLE) AS n_overrated
FROM model_scores
-- DuckDB may skip a range check on the strength of Parquet statistics, which ignore NaN.
WHERE stored_risk BETWEEN 0 AND 1 AND NOT isnan(stored_risk)
GROUP BY ALL
