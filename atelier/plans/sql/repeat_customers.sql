SELECT CAST(count(*) AS BIGINT) AS repeat_customers FROM (
  SELECT user_id FROM shop_orders GROUP BY user_id HAVING count(*) > 1)
