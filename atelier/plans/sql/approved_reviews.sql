SELECT id, product_id, user_name, stars, review, created_at FROM shop_order_items WHERE is_approved
