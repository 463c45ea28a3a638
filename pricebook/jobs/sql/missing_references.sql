WITH named AS (
  SELECT 'list_price.sku' AS reference, trim(sku) AS missing FROM list_price
  UNION ALL SELECT 'quote_price.st', CAST(st AS VARCHAR) FROM quote_price
  UNION ALL SELECT 'ship_to.st', CAST(st AS VARCHAR) FROM ship_to
  UNION ALL SELECT 'product.product', trim(product) FROM product WHERE trim(product_type) = 'S'
  UNION ALL SELECT 'quote_line.quote', trim(quote_type) || ' ' || CAST(quote_number AS VARCHAR) FROM quote_line
  UNION ALL SELECT 'quote_customer.quote', trim(quote_type) || ' ' || CAST(quote_number AS VARCHAR) FROM quote_customer
  UNION ALL SELECT 'quote_customer.address', CAST(address AS VARCHAR) FROM quote_customer),
known AS (
  SELECT 'list_price.sku' AS reference, trim(product) AS missing FROM product WHERE trim(product_type) = 'S'
  UNION SELECT 'quote_price.st', CAST(st AS VARCHAR) FROM ship_to
  UNION SELECT r, CAST(address AS VARCHAR) FROM address_book, (VALUES ('ship_to.st'), ('quote_customer.address')) x(r)
  UNION SELECT 'product.product', trim(sku) FROM item_branch
  UNION SELECT r, trim(quote_type) || ' ' || CAST(quote_number AS VARCHAR) FROM quote_header, (VALUES ('quote_line.quote'), ('quote_customer.quote')) x(r))
SELECT reference, missing, count(*) AS row_count FROM named ANTI JOIN known USING (reference, missing)
WHERE missing IS NOT NULL GROUP BY ALL
