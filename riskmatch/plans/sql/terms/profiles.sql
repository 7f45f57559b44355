-- Everything that gets scored: stored and exported requests, forms by their number, and
-- stored requests with their gaps filled, the other gender or less wealth.
SELECT 'needs' AS source, 0 AS drop_percent, * FROM needs
UNION ALL BY NAME
SELECT 'forms' AS source, 0 AS drop_percent, form_no AS id, * FROM forms
UNION ALL BY NAME
SELECT 'dump' AS source, 0 AS drop_percent, * FROM dump_winners
UNION ALL BY NAME
SELECT 'completed' AS source, 0 AS drop_percent, * FROM completed_profiles
UNION ALL BY NAME
SELECT 'swapped' AS source, 0 AS drop_percent, * REPLACE (1 - gender AS gender)
FROM needs WHERE gender IN (0, 1)
UNION ALL BY NAME
SELECT 'shock' AS source, * REPLACE (wealth * ((100 - drop_percent) / 100) AS wealth)
FROM (SELECT *, unnest([10, 30, 50]) AS drop_percent FROM needs)
