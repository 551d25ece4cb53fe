SELECT
  (SELECT CAST(coalesce(sum(total_payable), 0) AS DECIMAL(28,2)) FROM shop_orders) AS revenue,
  (SELECT CAST(sum(vat) AS DECIMAL(28,2)) FROM shop_orders) AS vat,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_orders) AS orders,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM shop_orders GROUP BY user_id HAVING count(*) > 1)) AS repeat_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_users WHERE date_trunc('month', created_at) = TIMESTAMP '2025-12-01') AS signups_month,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_users WHERE date_trunc('week', created_at) = TIMESTAMP '2025-12-29') AS signups_week,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_users WHERE CAST(created_at AS DATE) = DATE '2025-12-31') AS signups_day
