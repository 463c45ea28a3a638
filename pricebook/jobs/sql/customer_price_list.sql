WITH listed AS (
  SELECT sku, list_price FROM list_price
  WHERE effective_date <= TIMESTAMP '2022-06-15 20:00:00' AND (expiration_date IS NULL OR expiration_date >= TIMESTAMP '2022-06-15 20:00:00')
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY effective_date DESC, e1_updated_date DESC NULLS LAST, list_price) = 1),
priced AS (
  SELECT q.st, q.sku, q.min_order_quantity, l.list_price, q.quote_type, q.quote_number,
    CAST(coalesce(q.fixed_price, round(CAST(l.list_price AS DECIMAL(19,4)) * CAST(1 - q.discount AS DECIMAL(18,5)), 4)) AS DECIMAL(19,4)) AS unit_price
  FROM quote_price q LEFT JOIN listed l USING (sku)
  WHERE q.quote_status = 'A' AND q.effective_date <= TIMESTAMP '2022-06-15 20:00:00'
    AND (q.expiration_date IS NULL OR q.expiration_date >= TIMESTAMP '2022-06-15 20:00:00'))
SELECT st, sku, min_order_quantity, unit_price, list_price, quote_type, quote_number FROM priced WHERE unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY st, sku, min_order_quantity ORDER BY unit_price, quote_type, quote_number) = 1
