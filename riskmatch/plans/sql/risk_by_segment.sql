SELECT coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS gender,
       coalesce(flags, 'all') AS goals, count(*) AS n_requests, avg(score) AS mean_risk,
       avg(n_products) AS mean_products
FROM (SELECT (floor(age / 10)::BIGINT * 10)::VARCHAR AS band, gender::VARCHAR AS sex,
             income_investment || '/' || accumulation_investment AS flags, score, n_products
      FROM counted)
GROUP BY CUBE (band, sex, flags)
HAVING count(*) > 0
