SELECT
  CAST(count(*) FILTER (WHERE date_trunc('month', created_at) = TIMESTAMP '2025-12-01') AS BIGINT) AS signups_month,
  CAST(count(*) FILTER (WHERE date_trunc('week', created_at) = TIMESTAMP '2025-12-29') AS BIGINT) AS signups_week,
  CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-31') AS BIGINT) AS signups_day
FROM shop_users
