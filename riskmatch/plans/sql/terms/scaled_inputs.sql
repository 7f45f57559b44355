-- The inputs as each model's scaler presents them.
SELECT p.*, m.model_name, m.layers,
       list_transform(inputs, lambda x, slot: (x - m.centers[slot]) / m.scales[slot]) AS scaled
FROM profile_inputs p, risk_models m
