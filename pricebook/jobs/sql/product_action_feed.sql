SELECT sku, action FROM product_action WHERE updated_date >= TIMESTAMP '2022-06-10 00:00:00'
