-- Each scorable request under the live model.
SELECT * FROM model_scores WHERE model_name = 'live'
