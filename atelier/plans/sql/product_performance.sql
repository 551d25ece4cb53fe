SELECT p.id AS product_id,
  CAST(coalesce((SELECT sum(quantity) FROM shop_order_items i WHERE i.product_id = p.id), 0) AS BIGINT) AS units,
  CAST(coalesce((SELECT sum(price * quantity) FROM shop_order_items i WHERE i.product_id = p.id), 0) AS DECIMAL(28,2)) AS gross,
  CAST((SELECT count(DISTINCT order_id) FROM shop_order_items i WHERE i.product_id = p.id) AS BIGINT) AS orders,
  CAST((SELECT count(*) FROM shop_order_items i WHERE i.product_id = p.id AND i.is_approved AND i.stars IS NOT NULL) AS BIGINT) AS approved_reviews,
  (SELECT CAST(round(CAST(sum(stars) AS DECIMAL(20,0)) / count(*), 2) AS DECIMAL(3,2)) FROM shop_order_items i
     WHERE i.product_id = p.id AND i.is_approved AND i.stars IS NOT NULL HAVING count(*) > 0) AS mean_stars,
  CAST((SELECT count(*) FROM shop_cart c WHERE c.product_id = p.id) AS BIGINT) AS cart_lines,
  CAST((SELECT count(DISTINCT user_id) FROM shop_favorites f WHERE f.product_id = p.id) AS BIGINT) AS wishlist_users
FROM shop_products p
