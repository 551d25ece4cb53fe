SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(total_payable) AS DECIMAL(28,2)) AS revenue, CAST(sum(vat) AS DECIMAL(28,2)) AS vat,
  CAST(count(*) FILTER (WHERE lower(status) = 'cancelled by user') AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE lower(status) = 'returned by user') AS BIGINT) AS returned
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1
