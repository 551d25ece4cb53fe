SELECT user_id, min(id) AS default_address_id, arg_min(city, id) AS city, arg_min(postcode, id) AS postcode,
       CAST(count(*) AS BIGINT) AS addresses, count(*) <= 1 AS may_add_more
FROM shop_addresses GROUP BY user_id
