WITH
active_skus AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'S' AND discontinued = false),
active_lines AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'P' AND discontinued = false),
active_sts AS (SELECT st FROM ship_to WHERE status = 'S'),
qual AS (SELECT trim(sku) AS sku, nullif(trim(ppl), '') AS ppl FROM item_branch
         WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D'),
sku_map AS (SELECT DISTINCT 'S' AS lookup, sku, ppl FROM qual WHERE sku IN (SELECT code FROM active_skus)
            UNION
            SELECT DISTINCT 'P' AS lookup, sku, ppl FROM qual WHERE ppl IN (SELECT code FROM active_lines)),
dummy_sts AS (SELECT CAST(90714 AS BIGINT) AS st),
cand_addr AS (SELECT address, parent_address FROM address_book
              WHERE trim(address_type) = 'S' AND address IN (SELECT st FROM dummy_sts)),
cust AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, address FROM quote_customer),
resolved AS (SELECT c.quote_type, c.quote_number, a.address AS st FROM cust c JOIN cand_addr a
             ON c.address = CASE WHEN c.quote_type = 'F' THEN a.parent_address ELSE a.address END),
hdr AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(quote_status), '') AS quote_status
        FROM quote_header WHERE nullif(trim(country), '') = 'CN' AND nullif(trim(quote_status), '') = 'A'),
ql AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(sku), '') AS sku,
              nullif(trim(ppl), '') AS ppl, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time
       FROM quote_line WHERE nullif(trim(country), '') = 'CN' AND expiration_jd >= 122166
         AND nullif(trim(quote_type), '') IN ('D', 'P')),
line_scope AS (SELECT code FROM active_lines UNION SELECT ppl FROM sku_map WHERE lookup = 'S' AND ppl IS NOT NULL),
cands AS (
  SELECT 'S' AS level, l.quote_type, l.quote_number, h.quote_status, l.sku AS code, r.st, l.qty_raw, l.discount_raw, l.fixed_price_raw, l.effective_jd, l.expiration_jd, l.updated_jd, l.updated_time
  FROM ql l JOIN hdr h ON h.quote_type = l.quote_type AND h.quote_number = l.quote_number
  JOIN resolved r ON r.quote_type = l.quote_type AND r.quote_number = l.quote_number
  WHERE l.sku IN (SELECT code FROM active_skus)
  UNION ALL
  SELECT 'P' AS level, l.quote_type, l.quote_number, h.quote_status, l.ppl AS code, r.st, l.qty_raw, l.discount_raw, l.fixed_price_raw, l.effective_jd, l.expiration_jd, l.updated_jd, l.updated_time
  FROM ql l JOIN hdr h ON h.quote_type = l.quote_type AND h.quote_number = l.quote_number
  JOIN resolved r ON r.quote_type = l.quote_type AND r.quote_number = l.quote_number
  WHERE l.ppl IN (SELECT code FROM line_scope)),
sets AS (
  SELECT 'K' AS set, quote_type, quote_number, quote_status, code AS sku, CAST(NULL AS VARCHAR) AS ppl, st, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time
  FROM cands WHERE level = 'S'
  UNION ALL
  SELECT m.lookup AS set, c.quote_type, c.quote_number, c.quote_status, m.sku, c.code AS ppl, c.st, c.qty_raw, c.discount_raw, c.fixed_price_raw, c.effective_jd, c.expiration_jd, c.updated_jd, c.updated_time
  FROM cands c JOIN sku_map m ON m.ppl = c.code WHERE c.level = 'P'),
whole AS (SELECT * FROM sets WHERE qty_raw IS NOT NULL AND qty_raw % 100 = 0),
once AS (SELECT set, quote_type, quote_number, quote_status, sku, ppl, st, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time FROM whole GROUP BY set, quote_type, quote_number, quote_status, sku, ppl, st, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time HAVING count(*) = 1),
keyed AS (SELECT * FROM once WHERE quote_type IS NOT NULL AND quote_number IS NOT NULL AND sku IS NOT NULL
          AND st IS NOT NULL AND qty_raw IS NOT NULL),
f1 AS (SELECT * EXCLUDE (best) FROM (
  SELECT *, max(effective_jd) OVER (PARTITION BY set, quote_type, quote_number, sku, st, qty_raw) AS best FROM keyed) WHERE effective_jd = best),
f2 AS (SELECT * EXCLUDE (best) FROM (
  SELECT *, max(updated_jd) OVER (PARTITION BY set, quote_type, quote_number, sku, st, qty_raw) AS best FROM f1) WHERE updated_jd = best),
f3 AS (SELECT * EXCLUDE (best) FROM (
  SELECT *, max(updated_time) OVER (PARTITION BY set, quote_type, quote_number, sku, st, qty_raw) AS best FROM f2) WHERE updated_time = best),
f4 AS (SELECT * EXCLUDE (best) FROM (
  SELECT *, min(discount_raw) OVER (PARTITION BY set, quote_type, quote_number, sku, st, qty_raw) AS best FROM f3) WHERE discount_raw = best),
w AS (SELECT * EXCLUDE (best) FROM (
  SELECT *, min(fixed_price_raw) OVER (PARTITION BY set, quote_type, quote_number, sku, st, qty_raw) AS best FROM f4) WHERE fixed_price_raw = best),
fmt AS (SELECT set, quote_type, quote_number, quote_status, sku, CASE WHEN set = 'K' THEN NULL ELSE ppl END AS ppl, st,
  CAST(qty_raw // 100 AS INTEGER) AS min_order_quantity,
  CASE WHEN discount_raw <> 0 THEN CAST(CAST(discount_raw AS DECIMAL(19,0)) * 0.00001 AS DECIMAL(19,5)) END AS discount,
  CASE WHEN fixed_price_raw <> 0 THEN CAST(CAST(fixed_price_raw AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) END AS fixed_price,
  CASE WHEN effective_jd > 0 AND effective_jd % 1000 > 0 THEN make_timestamp(1900 + effective_jd // 1000, 1, 1, 0, 0, 0) + to_days(CAST(effective_jd % 1000 - 1 AS INTEGER)) END AS effective_date,
  CASE WHEN expiration_jd > 0 AND expiration_jd % 1000 > 0 THEN make_timestamp(1900 + expiration_jd // 1000, 1, 1, 23, 59, 59) + to_days(CAST(expiration_jd % 1000 - 1 AS INTEGER)) END AS expiration_date,
  CASE WHEN updated_jd > 0 AND updated_jd % 1000 > 0 AND updated_time >= 0 AND updated_time // 10000 <= 23 AND (updated_time // 100) % 100 <= 59 AND updated_time % 100 <= 59 THEN make_timestamp(1900 + updated_jd // 1000, 1, 1, updated_time // 10000, (updated_time // 100) % 100, updated_time % 100) + to_days(CAST(updated_jd % 1000 - 1 AS INTEGER)) END AS e1_updated_date
  FROM w),
layered AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_type, quote_number, sku, min_order_quantity ORDER BY
      CASE source WHEN 'K' THEN 1 WHEN 'S' THEN 2 WHEN 'P' THEN 3 ELSE 4 END,
      expiration_date DESC NULLS LAST, ppl ASC NULLS LAST, quote_status ASC NULLS LAST) AS rn
  FROM (SELECT set AS source, quote_type, quote_number, quote_status, sku, ppl, st, min_order_quantity, discount, fixed_price, effective_date, expiration_date, e1_updated_date, 'System' AS updated_by, TIMESTAMP '2022-06-15 20:00:00' AS updated_date FROM fmt))
  WHERE rn = 1)
SELECT e1_updated_date, sku, quote_type, quote_number, discount, fixed_price, min_order_quantity, effective_date, expiration_date
FROM layered WHERE updated_date >= TIMESTAMP '2022-06-10 00:00:00'
