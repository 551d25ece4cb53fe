SELECT order_id, user_id, user_name, status, total_payable FROM shop_orders
WHERE contains(lower(concat_ws(chr(9), order_id, CAST(user_id AS VARCHAR), user_name, status,
                              CAST(total_payable AS VARCHAR))), 'returned')
