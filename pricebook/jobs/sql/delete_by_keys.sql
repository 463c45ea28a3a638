SELECT * FROM quote_price WHERE sku NOT IN (SELECT product FROM product WHERE product_type = 'S' AND discontinued = true)
