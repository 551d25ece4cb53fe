SELECT p.id AS product_id, CAST(count(i.id) AS BIGINT) AS reviews,
       CAST(round(CAST(sum(i.stars) AS DECIMAL(20,0)) / count(i.id), 2) AS DECIMAL(3,2)) AS mean_stars
FROM shop_products p LEFT JOIN shop_order_items i
  ON i.product_id = p.id AND i.is_approved AND i.stars IS NOT NULL
GROUP BY p.id
