SELECT u.id AS user_id, lower(trim(u.email)) AS email,
  CAST((SELECT count(*) FROM shop_orders o WHERE o.user_id = u.id) AS BIGINT) AS orders,
  CAST(coalesce((SELECT sum(total_payable) FROM shop_orders o WHERE o.user_id = u.id), 0) AS DECIMAL(28,2)) AS spent,
  (SELECT min(created_at) FROM shop_orders o WHERE o.user_id = u.id) AS first_order_at,
  (SELECT max(created_at) FROM shop_orders o WHERE o.user_id = u.id) AS last_order_at,
  CAST((SELECT count(*) FROM shop_cart c WHERE c.user_id = u.id) AS BIGINT) AS cart_lines,
  CAST((SELECT count(DISTINCT product_id) FROM shop_favorites f WHERE f.user_id = u.id) AS BIGINT) AS favorites,
  (SELECT min(id) FROM shop_addresses a WHERE a.user_id = u.id) AS default_address_id
FROM shop_users u
