SELECT id, price, discount_pct,
       CAST(round(price * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS DECIMAL(12,2)) AS sale_price
FROM shop_products
