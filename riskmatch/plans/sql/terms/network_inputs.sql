-- What is fed to a network: the scaled inputs as they are, or with one of them set to 0.
SELECT *, NULL::INTEGER AS neutral_slot, scaled AS fed FROM scaled_inputs
UNION ALL
SELECT *, list_transform(scaled, lambda z, slot: if(slot = neutral_slot + 1, 0, z))
FROM (SELECT *, unnest(range(9))::INTEGER AS neutral_slot FROM scaled_inputs)
