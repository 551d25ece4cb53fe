SELECT o.order_id, o.user_id, o.status, o.created_at FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM shop_requests r WHERE r.op = 'order_status' AND r.channel = 'member'
              AND r.order_id = o.order_id AND r.user_id = o.user_id)
