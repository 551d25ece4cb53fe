SELECT a.id AS anchor_id, b.id AS product_id
FROM shop_products a JOIN shop_products b ON a.category_id = b.category_id AND a.id <> b.id
WHERE a.best_seller
