-- Each scorable form under the live model; `id` is its form number.
SELECT * FROM network_outputs
WHERE source = 'forms' AND neutral_slot IS NULL AND model_name = 'live'
