SELECT i.id, i.order_id, i.product_id, p.name AS product_name, p.main_image, i.quantity, i.size, i.colour,
  CAST(round(i.price * (100 - coalesce(i.discount_pct, 0)) * 0.01, 2) AS DECIMAL(12,2)) AS unit_price,
  CAST(round(i.price * (100 - coalesce(i.discount_pct, 0)) * 0.01 * i.quantity, 2) AS DECIMAL(18,2)) AS amount
FROM shop_order_items i JOIN shop_products p ON p.id = i.product_id
