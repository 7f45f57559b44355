-- The well-formed messages, numbered per client in order of arrival.
SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY seq) AS slot
FROM decoded
WHERE id IS NOT NULL AND client_id IS NOT NULL
