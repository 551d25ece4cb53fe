SELECT a.id AS product_id, b.id AS sibling_id, b.colour AS sibling_colour, b.variant_name AS sibling_variant
FROM shop_products a JOIN shop_products b ON a.batch_id = b.batch_id
