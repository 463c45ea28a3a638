WITH
active_skus AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'S' AND discontinued = false),
active_lines AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'P' AND discontinued = false),
active_sts AS (SELECT st FROM ship_to WHERE status = 'S'),
qual AS (SELECT trim(sku) AS sku, nullif(trim(ppl), '') AS ppl FROM item_branch
         WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D'),
sku_map AS (SELECT DISTINCT 'S' AS lookup, sku, ppl FROM qual WHERE sku IN (SELECT code FROM active_skus)
            UNION
            SELECT DISTINCT 'P' AS lookup, sku, ppl FROM qual WHERE ppl IN (SELECT code FROM active_lines))
SELECT code AS sku, code NOT IN (SELECT sku FROM qual) AS discontinued FROM active_skus
