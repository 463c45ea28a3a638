WITH
active_skus AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'S' AND discontinued = false),
active_lines AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'P' AND discontinued = false),
active_sts AS (SELECT st FROM ship_to WHERE status = 'S'),
qual AS (SELECT trim(sku) AS sku, nullif(trim(ppl), '') AS ppl FROM item_branch
         WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D'),
sku_map AS (SELECT DISTINCT 'S' AS lookup, sku, ppl FROM qual WHERE sku IN (SELECT code FROM active_skus)
            UNION
            SELECT DISTINCT 'P' AS lookup, sku, ppl FROM qual WHERE ppl IN (SELECT code FROM active_lines)),
cand_addr AS (SELECT address, parent_address FROM address_book
              WHERE trim(address_type) = 'S' AND address IN (SELECT st FROM active_sts)),
cust AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, address FROM quote_customer),
resolved AS (SELECT c.quote_type, c.quote_number, a.address AS st FROM cust c JOIN cand_addr a
             ON c.address = CASE WHEN c.quote_type = 'F' THEN a.parent_address ELSE a.address END),
hdr AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(quote_status), '') AS quote_status
        FROM quote_header WHERE nullif(trim(country), '') = 'CN' AND nullif(trim(quote_status), '') = 'A'),
ql AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(sku), '') AS sku,
              nullif(trim(ppl), '') AS ppl, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time
       FROM quote_line WHERE nullif(trim(country), '') = 'CN' AND expiration_jd >= 122166
         AND nullif(trim(quote_type), '') IN ('F', 'E', 'D', 'P')),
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
k AS (SELECT quote_type, quote_number, quote_status, code AS sku, CAST(NULL AS VARCHAR) AS ppl, st, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time FROM cands WHERE level = 'S')
SELECT quote_type, quote_number, quote_status, sku, ppl, st, qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time FROM k GROUP BY ALL HAVING count(*) = 1
