SELECT p.id,
  coalesce((SELECT CAST(round(CAST(sum(i.stars) AS DECIMAL(20,0)) / count(*), 4) AS DECIMAL(5,4))
            FROM shop_order_items i WHERE i.product_id = p.id AND i.is_reviewed AND i.stars IS NOT NULL
            HAVING count(*) > 0), p.overall_rating) AS overall_rating
FROM shop_products p
