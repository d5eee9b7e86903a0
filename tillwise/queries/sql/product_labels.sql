SELECT product_id,
       upper(word[1]) || lower(word[2:]) || ' '
         || if(sub_category LIKE '%s', sub_category[:-2], sub_category) AS label
FROM (SELECT *, nullif(regexp_extract(name, '[^ ]+'), '') AS word FROM shop_products)
