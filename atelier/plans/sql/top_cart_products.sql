WITH t AS (
  SELECT product_id, count(*) AS cart_lines,
         row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
  FROM shop_cart GROUP BY product_id ORDER BY cart_lines DESC, product_id LIMIT 10)
SELECT CAST(t.rank AS INTEGER) AS rank, t.product_id, p.name, CAST(t.cart_lines AS BIGINT) AS cart_lines
FROM t JOIN shop_products p ON p.id = t.product_id
