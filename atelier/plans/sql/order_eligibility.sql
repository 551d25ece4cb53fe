SELECT order_id, status,
  CAST(floor((epoch_us(TIMESTAMP '2025-12-31 12:00:00') - epoch_us(last_updated_at)) / 86400000000.0) AS BIGINT) AS days_since_update,
  coalesce(status = 'shipped' AND floor((epoch_us(TIMESTAMP '2025-12-31 12:00:00') - epoch_us(last_updated_at)) / 86400000000.0) < 15, false) AS returnable,
  coalesce(status IN ('order placed', 'processing', 'out for delivery'), false) AS cancellable
FROM shop_orders
