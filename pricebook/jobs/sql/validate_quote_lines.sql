WITH l AS (SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(sku), '') AS sku,
                  nullif(trim(ppl), '') AS ppl, qty_raw FROM quote_line)
SELECT *, 'fractional_quantity' AS reason FROM l WHERE qty_raw IS NULL OR qty_raw % 100 <> 0
UNION ALL SELECT *, 'no_item' FROM l WHERE sku IS NULL AND ppl IS NULL
