SELECT product, product_type, business_unit, discontinued FROM product
WHERE product_type = 'S' AND discontinued = false ORDER BY product
