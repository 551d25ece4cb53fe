SELECT u.id AS user_id,
  CAST((SELECT count(*) FROM shop_cart c WHERE c.user_id = u.id) AS BIGINT) AS cart_lines,
  CAST((SELECT count(*) FROM shop_favorites f WHERE f.user_id = u.id) AS BIGINT) AS favorites
FROM shop_users u
