WITH stars AS (SELECT unnest([5, 4, 3, 2, 1]) AS star),
a AS (SELECT product_id, stars FROM shop_order_items WHERE is_approved AND stars BETWEEN 1 AND 5),
c AS (SELECT p.id AS product_id, s.star,
        (SELECT count(*) FROM a WHERE a.product_id = p.id AND a.stars = s.star) AS reviews,
        (SELECT count(*) FROM a WHERE a.product_id = p.id) AS total
      FROM shop_products p, stars s)
SELECT product_id, CAST(star AS INTEGER) AS star, CAST(reviews AS BIGINT) AS reviews,
       CASE WHEN total > 0 THEN reviews * 100.0 / total END AS share
FROM c
