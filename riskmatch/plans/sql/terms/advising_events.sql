-- Each admitted id's first event.
SELECT * FROM admitted QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
