-- The first unit of the last layer. The values between layers are carried as `biases`.
SELECT * EXCLUDE (layers, fed),
       list_reduce(
           list_prepend({activation: '', weights: []::DOUBLE[][], biases: fed}, layers),
           lambda below, layer: {
               activation: '',
               weights: []::DOUBLE[][],
               biases: list_transform(
                   list_transform(layer.weights, lambda weights, unit:
                       layer.biases[unit] + list_dot_product(weights, below.biases)),
                   lambda total: CASE layer.activation
                       WHEN 'relu' THEN greatest(total, 0)
                       WHEN 'sigmoid' THEN 1 / (1 + exp(-total))
                       ELSE total END)}
       ).biases[1] AS score
FROM network_inputs
