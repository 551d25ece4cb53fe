SELECT order_id, seq, ts, channel, user_id, status FROM (
  SELECT DISTINCT * FROM shop_requests WHERE op = 'order_status' AND order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
