SELECT c.id AS category_id, c.name,
       CAST((SELECT count(*) FROM shop_products p WHERE p.category_id = c.id) AS BIGINT) AS products
FROM shop_categories c
