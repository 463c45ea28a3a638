WITH
act0 AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'S' AND discontinued = false),
qual0 AS (SELECT trim(sku) AS sku FROM item_branch
          WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D'),
verd AS (SELECT a.code AS sku, a.code NOT IN (SELECT sku FROM qual0) AS disc FROM act0 a),
p1 AS (SELECT product, product_type, business_unit,
              CASE WHEN product IN (SELECT sku FROM verd WHERE disc) THEN true ELSE discontinued END AS discontinued,
              updated_by, updated_date FROM product),
restored AS (SELECT DISTINCT product AS code FROM product_discontinued WHERE product IN (SELECT sku FROM qual0)),
p2 AS (SELECT * FROM p1 UNION ALL
       SELECT DISTINCT d.product, d.product_type, d.business_unit, false, 'System', TIMESTAMP '2022-06-15 20:00:00'
       FROM product_discontinued d WHERE d.product IN (SELECT code FROM restored)
         AND NOT EXISTS (SELECT 1 FROM p1 WHERE p1.product = d.product AND p1.product_type = d.product_type))
SELECT * FROM p2
