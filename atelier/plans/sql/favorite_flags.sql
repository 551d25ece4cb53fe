SELECT DISTINCT c.user_id, c.product_id,
       EXISTS (SELECT 1 FROM shop_favorites f WHERE f.user_id = c.user_id AND f.product_id = c.product_id) AS is_favorite
FROM shop_cart c
