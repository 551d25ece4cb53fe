SELECT o.order_id, o.user_id, o.status, o.total_payable,
       strftime(o.created_at, '%B %-d, %Y') AS order_date,
       a.name AS address_name, a.full_address, a.city, a.postcode,
       (SELECT u.email FROM shop_users u WHERE u.id = o.user_id) AS email
FROM shop_orders o JOIN shop_addresses a ON a.id = o.address_id
