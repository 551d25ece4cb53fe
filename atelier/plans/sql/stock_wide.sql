SELECT product_id,
  CAST(max(qty) FILTER (WHERE size = '6') AS INTEGER) AS size_6,
  CAST(max(qty) FILTER (WHERE size = '7') AS INTEGER) AS size_7,
  CAST(max(qty) FILTER (WHERE size = '8') AS INTEGER) AS size_8,
  CAST(max(qty) FILTER (WHERE size = '9') AS INTEGER) AS size_9,
  CAST(max(qty) FILTER (WHERE size = '10') AS INTEGER) AS size_10,
  CAST(max(qty) FILTER (WHERE size = '11') AS INTEGER) AS size_11,
  CAST(max(qty) FILTER (WHERE size = '12') AS INTEGER) AS size_12,
  CAST(max(qty) FILTER (WHERE size = '13') AS INTEGER) AS size_13
FROM shop_stock WHERE wear_type = 'shoes' GROUP BY product_id
