WITH reached AS (
  SELECT trim(c.quote_type) AS quote_type, c.quote_number, a.address AS st
  FROM quote_customer c JOIN address_book a ON c.address = CASE WHEN trim(c.quote_type) = 'F' THEN a.parent_address ELSE a.address END
  WHERE trim(a.address_type) = 'S' AND a.address IN (SELECT st FROM ship_to WHERE status = 'S')),
line AS (
  SELECT DISTINCT trim(quote_type) AS quote_type, quote_number, trim(sku) AS sku, trim(ppl) AS ppl, qty_raw
  FROM quote_line WHERE trim(country) = 'CN' AND expiration_jd >= 122166),
member AS (
  SELECT DISTINCT trim(sku) AS sku, trim(ppl) AS ppl FROM item_branch
  WHERE starts_with(trim(branch), 'CN') AND stocking_type IS NOT NULL AND trim(stocking_type) <> 'D' AND trim(ppl) <> ''),
backed AS (
  SELECT quote_type, quote_number, sku, qty_raw FROM line
  UNION SELECT l.quote_type, l.quote_number, m.sku, l.qty_raw FROM line l JOIN member m USING (ppl)),
judged AS (
  SELECT q.quote_type, q.quote_number, q.sku, q.st, q.min_order_quantity, CASE
    WHEN NOT EXISTS (SELECT 1 FROM quote_header h WHERE trim(h.quote_type) = q.quote_type AND h.quote_number = q.quote_number
                     AND trim(h.country) = 'CN' AND trim(h.quote_status) = 'A') THEN 'quote'
    WHEN NOT EXISTS (SELECT 1 FROM reached r WHERE r.quote_type = q.quote_type AND r.quote_number = q.quote_number AND r.st = q.st) THEN 'ship_to'
    WHEN NOT EXISTS (SELECT 1 FROM backed b WHERE b.quote_type = q.quote_type AND b.quote_number = q.quote_number AND b.sku = q.sku
                     AND b.qty_raw = 100 * CAST(q.min_order_quantity AS BIGINT)) THEN 'line' END AS reason
  FROM quote_price q WHERE q.expiration_date IS NULL OR q.expiration_date >= TIMESTAMP '2022-06-15 20:00:00')
SELECT quote_type, quote_number, sku, st, min_order_quantity, reason FROM judged WHERE reason IS NOT NULL
