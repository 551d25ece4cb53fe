WITH r AS (
  SELECT s.product_id, s.size, s.ord,
         CASE WHEN s.wear_type = 'shoes' THEN upper(s.size) || ' UK' ELSE upper(s.size) END AS label,
         coalesce(s.qty > 0, false) AS selectable
  FROM shop_stock s WHERE s.product_id IN (SELECT id FROM shop_products))
SELECT r.*, bool_or(selectable) OVER (PARTITION BY product_id) AS any_selectable FROM r
