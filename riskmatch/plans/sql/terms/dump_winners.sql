-- Each exported id's last well-formed line.
SELECT * EXCLUDE (line_no, well_formed)
FROM dump_rows
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
