SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS signups
FROM shop_users WHERE created_at >= TIMESTAMP '2025-12-24 00:00:00' GROUP BY 1
