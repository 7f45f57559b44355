SELECT a.seq, a.client_id AS charged_client_id, n.* FROM admitted a JOIN needs n ON n.id = a.id
