SELECT id, name, title, price, discount_pct, main_image
FROM shop_products WHERE best_seller
