WITH p AS (SELECT id, name, colour, price,
        CAST(round(price * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS DECIMAL(12,2)) AS sale_price
        FROM shop_products)
SELECT * FROM p
WHERE sale_price BETWEEN 20 AND 60
  AND lower(colour) IN ('black', 'navy')
  AND EXISTS (SELECT 1 FROM shop_stock s WHERE s.product_id = p.id
              AND lower(s.size) IN ('m', '32') AND s.qty IS NOT NULL)
