SELECT order_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(28,2)) AS gross
FROM shop_order_items GROUP BY order_id
