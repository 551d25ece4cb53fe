SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, title, created_at
FROM shop_products ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 5
