-- Each message with the two payload members, null unless they are 64-bit integer literals.
SELECT seq, sent_at,
       if(json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'),
          try_cast(body ->> '$.id' AS BIGINT), NULL) AS id,
       if(json_type(body, '$.client_id') IN ('BIGINT', 'UBIGINT'),
          try_cast(body ->> '$.client_id' AS BIGINT), NULL) AS client_id
FROM (SELECT seq, sent_at, try_cast(try(decode(payload)) AS JSON) AS body FROM notifications)
