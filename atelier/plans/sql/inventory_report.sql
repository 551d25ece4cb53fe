SELECT p.id, p.name,
  CAST(max(s.qty) FILTER (WHERE s.size = '28') AS INTEGER) AS size_28,
  CAST(max(s.qty) FILTER (WHERE s.size = '30') AS INTEGER) AS size_30,
  CAST(max(s.qty) FILTER (WHERE s.size = '32') AS INTEGER) AS size_32,
  CAST(max(s.qty) FILTER (WHERE s.size = '34') AS INTEGER) AS size_34,
  CAST(max(s.qty) FILTER (WHERE s.size = '36') AS INTEGER) AS size_36,
  CAST(max(s.qty) FILTER (WHERE s.size = '38') AS INTEGER) AS size_38,
  CAST(max(s.qty) FILTER (WHERE s.size = '40') AS INTEGER) AS size_40,
  CAST(max(s.qty) FILTER (WHERE s.size = '42') AS INTEGER) AS size_42,
  CAST(max(s.qty) FILTER (WHERE s.size = '44') AS INTEGER) AS size_44,
  CAST(max(s.qty) FILTER (WHERE s.size = '46') AS INTEGER) AS size_46
FROM shop_products p LEFT JOIN shop_stock s ON s.product_id = p.id
WHERE lower(trim(p.wear_type)) = 'bottom'
GROUP BY p.id, p.name
