-- The forms that have a client, under the ids that follow the request table's.
SELECT *, (SELECT coalesce(max(id), 0) FROM needs) + row_number() OVER (ORDER BY form_no) AS id
FROM forms
WHERE client_id IS NOT NULL
