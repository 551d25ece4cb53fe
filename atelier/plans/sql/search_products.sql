SELECT p.id, p.name, p.description, p.main_image, c.name AS category
FROM shop_products p JOIN shop_categories c ON p.category_id = c.id
WHERE p.name ILIKE '%denim%' OR p.description ILIKE '%denim%'
