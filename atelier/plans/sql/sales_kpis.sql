SELECT CAST(coalesce(sum(total_payable), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(vat) AS DECIMAL(28,2)) AS vat, CAST(count(*) AS BIGINT) AS orders FROM shop_orders
