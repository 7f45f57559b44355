SELECT id, scaled FROM scaled_inputs WHERE source = 'needs' AND model_name = 'live'
