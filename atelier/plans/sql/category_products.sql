WITH c AS (SELECT id AS category_id, name AS category FROM shop_categories
           WHERE lower(name) IN ('belts', 'wallets')),
r AS (SELECT p.id, p.name, p.price, p.wear_type, p.category_id, c.category
      FROM shop_products p JOIN c ON p.category_id = c.category_id
      WHERE lower(trim(p.wear_type)) IN ('belt', 'wallet'))
SELECT r.*, CAST(count(*) OVER (PARTITION BY category_id) AS BIGINT) AS category_count FROM r
