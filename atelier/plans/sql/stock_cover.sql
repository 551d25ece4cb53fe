WITH recent AS (
  SELECT product_id, lower(trim(size)) AS size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM shop_order_items
  WHERE created_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 30 DAY AND created_at < TIMESTAMP '2025-12-31 12:00:00'
  GROUP BY ALL)
SELECT s.product_id, s.size, s.qty, coalesce(r.units, 0) AS units,
  CASE WHEN s.qty IS NULL OR coalesce(r.units, 0) <= 0 THEN NULL WHEN s.qty < 0 THEN 0.0
       ELSE CAST(s.qty AS DOUBLE) * 30 / r.units END AS days_left
FROM shop_stock s LEFT JOIN recent r ON r.product_id = s.product_id AND r.size = s.size
