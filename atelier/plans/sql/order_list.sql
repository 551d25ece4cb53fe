SELECT o.order_id, o.user_id, o.status, o.total_payable, o.created_at, a.city,
  CAST((SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS BIGINT) AS lines
FROM shop_orders o JOIN shop_addresses a ON a.id = o.address_id
