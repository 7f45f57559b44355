-- Each scorable request under each model.
SELECT * FROM network_outputs WHERE source = 'needs' AND neutral_slot IS NULL
