WITH qual0 AS (SELECT trim(sku) AS sku FROM item_branch
               WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D')
SELECT * FROM product
UNION ALL
SELECT DISTINCT d.product, d.product_type, d.business_unit, false, 'System', TIMESTAMP '2022-06-15 20:00:00'
FROM product_discontinued d
WHERE d.product IN (SELECT sku FROM qual0)
  AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product = d.product AND p.product_type = d.product_type)
