SELECT p.id, p.name, p.price, c.name AS category, s.name AS subcategory
FROM shop_products p
LEFT JOIN shop_categories c ON p.category_id = c.id
LEFT JOIN shop_subcategories s ON p.subcategory_id = s.id
