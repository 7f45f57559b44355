-- The incoming forms without their copies.
SELECT DISTINCT ON (form_no) * FROM new_requests
