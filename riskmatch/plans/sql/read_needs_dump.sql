SELECT * FROM dump_rows WHERE well_formed
UNION ALL BY NAME
SELECT line_no, well_formed FROM dump_rows WHERE NOT well_formed
