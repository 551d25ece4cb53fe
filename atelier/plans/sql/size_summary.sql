WITH pairs AS (
  SELECT product_id, string_agg(size || ':' || CAST(qty AS VARCHAR), ':' ORDER BY ord) AS sizes
  FROM shop_stock WHERE qty IS NOT NULL GROUP BY product_id)
SELECT p.id, lower(trim(p.wear_type)) AS wear_type, pairs.sizes
FROM shop_products p LEFT JOIN pairs ON pairs.product_id = p.id
WHERE lower(trim(p.wear_type)) IN ('top', 'bottom')
