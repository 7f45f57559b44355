SELECT id, client_id, '{"id":' || id || ',"client_id":' || client_id || '}' AS payload FROM needs
