SELECT c.id, c.user_id, c.product_id, c.selected_size, c.quantity, p.price, p.discount_pct,
       lower(trim(p.wear_type)) AS wear_type, s.qty AS size_qty
FROM shop_cart c JOIN shop_products p ON p.id = c.product_id
LEFT JOIN shop_stock s ON s.product_id = c.product_id AND s.size = lower(trim(c.selected_size))
