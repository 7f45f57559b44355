SELECT seq,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN client_id IS NULL THEN 'bad_client'
            ELSE 'ok' END AS status,
       if(client_id IS NULL, NULL, id) AS id,
       if(id IS NULL, NULL, client_id) AS client_id
FROM decoded
