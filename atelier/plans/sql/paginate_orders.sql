WITH s AS (SELECT order_id, created_at, status,
         row_number() OVER (ORDER BY created_at DESC, order_id) AS pos FROM shop_orders)
SELECT CAST(pos - 20 AS INTEGER) AS serial, order_id, created_at, status,
       CAST(ceil((SELECT count(*) FROM shop_orders) / 10.0) AS BIGINT) AS pages
FROM s WHERE pos BETWEEN 21 AND 30
