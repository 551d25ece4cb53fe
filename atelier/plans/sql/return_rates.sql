WITH lines AS (
  SELECT i.product_id, lower(trim(i.size)) AS size, coalesce(i.quantity, 0) AS units, lower(o.status) AS status,
    coalesce(i.price, 0) * (100 - coalesce(i.discount_pct, 0)) * coalesce(i.quantity, 0) AS hundredths
  FROM shop_order_items i JOIN shop_orders o USING (order_id)),
sums AS (
  SELECT product_id, size,
    coalesce(sum(units) FILTER (status <> 'cancelled by user'), 0) AS sold,
    coalesce(sum(units) FILTER (status = 'cancelled by user'), 0) AS cancelled,
    coalesce(sum(units) FILTER (status = 'returned by user'), 0) AS returned,
    coalesce(sum(CAST(hundredths * 10000 AS HUGEINT)) FILTER (status = 'returned by user'), 0) AS parts
  FROM lines GROUP BY ALL)
SELECT product_id, size, CAST(sold AS BIGINT) AS sold, CAST(cancelled AS BIGINT) AS cancelled, CAST(returned AS BIGINT) AS returned,
  CASE WHEN sold > 0 THEN CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS return_rate,
  CAST((parts + 5000) // 10000 AS DECIMAL(26,0)) * CAST(0.01 AS DECIMAL(2,2)) AS refund
FROM sums
