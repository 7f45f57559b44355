SELECT *, if(id IN (SELECT id FROM needs), 'replaced', 'inserted') AS origin FROM dump_winners
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM needs WHERE id NOT IN (SELECT id FROM dump_winners)
