SELECT * FROM product_discontinued
UNION ALL
SELECT DISTINCT p.product, p.product_type, p.business_unit FROM product p
WHERE p.product_type = 'S' AND p.discontinued = true
  AND NOT EXISTS (SELECT 1 FROM product_discontinued d WHERE d.product = p.product AND d.product_type = p.product_type)
