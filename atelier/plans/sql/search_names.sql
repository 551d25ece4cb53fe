SELECT id, name FROM shop_products
WHERE name IS NOT NULL
  AND contains(regexp_replace(lower(trim(name, ' ' || chr(9) || chr(10) || chr(13))), '\s+', ' ', 'g'), 'slim-fit cotton')
