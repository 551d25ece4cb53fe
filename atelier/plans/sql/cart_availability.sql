SELECT c.id, c.user_id, c.product_id,
       EXISTS (SELECT 1 FROM shop_stock s WHERE s.product_id = c.product_id AND s.qty > 0) AS in_stock
FROM shop_cart c WHERE c.product_id IN (SELECT id FROM shop_products)
