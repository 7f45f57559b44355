-- Each advised request with every product as it stood when the request was announced.
SELECT a.id, s.*
FROM advised a
JOIN (SELECT *, '-infinity'::TIMESTAMP AS changed_at, false AS withdrawn FROM products
      UNION ALL BY NAME
      SELECT * FROM product_changes) s ON s.changed_at <= a.sent_at
QUALIFY row_number() OVER (
    PARTITION BY a.id, s.product_id ORDER BY s.changed_at DESC, s.change_no DESC) = 1
    AND NOT s.withdrawn
