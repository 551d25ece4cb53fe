WITH rows AS (
  SELECT 'cart' AS kind, user_id, id AS cart_id, product_id, selected_size, quantity FROM shop_cart
  UNION ALL
  SELECT 'favorite', user_id, NULL, product_id, NULL, NULL FROM shop_favorites)
SELECT r.kind, r.user_id, r.cart_id, r.product_id, r.selected_size, r.quantity,
       p.name AS product_name, p.price, c.name AS category, s.name AS subcategory
FROM rows r JOIN shop_products p ON p.id = r.product_id
JOIN shop_categories c ON c.id = p.category_id
JOIN shop_subcategories s ON s.id = p.subcategory_id
