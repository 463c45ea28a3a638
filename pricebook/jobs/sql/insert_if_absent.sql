SELECT * FROM product
UNION ALL
SELECT DISTINCT d.product, d.product_type, d.business_unit, false, 'System', TIMESTAMP '2022-06-15 20:00:00'
FROM product_discontinued d
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product = d.product AND p.product_type = d.product_type)
