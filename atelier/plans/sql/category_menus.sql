SELECT id, name, CASE WHEN is_accessory THEN 'accessories' ELSE 'apparel' END AS menu
FROM shop_categories WHERE lower(status) = 'active'
