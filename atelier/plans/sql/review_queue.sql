SELECT i.id, i.product_id, p.name AS product_name, i.user_name, i.stars, i.review, i.is_approved
FROM shop_order_items i JOIN shop_products p ON p.id = i.product_id WHERE i.is_reviewed
