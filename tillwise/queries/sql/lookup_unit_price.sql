SELECT order_item_id, price::DOUBLE AS catalogue_price,
       coalesce(i.unit_price, price)::DOUBLE AS unit_price,
       CASE WHEN i.unit_price = price THEN 'same' WHEN i.unit_price <> price THEN 'differs'
            WHEN price IS NOT NULL THEN 'filled' WHEN i.unit_price IS NOT NULL THEN 'unlisted'
            ELSE 'missing' END AS price_state
FROM shop_order_items i LEFT JOIN shop_products USING (product_id)
