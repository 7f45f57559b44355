SELECT seq, id, client_id, slot::INTEGER AS slot FROM admitted
