SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(sku), '') AS sku,
  nullif(trim(ppl), '') AS ppl, nullif(trim(country), '') AS country,
  CASE WHEN qty_raw <> 0 THEN CAST(CAST(qty_raw AS DECIMAL(19,0)) * 0.01 AS DECIMAL(19,2)) END AS quantity, CASE WHEN discount_raw <> 0 THEN CAST(CAST(discount_raw AS DECIMAL(19,0)) * 0.00001 AS DECIMAL(19,5)) END AS discount,
  CASE WHEN fixed_price_raw <> 0 THEN CAST(CAST(fixed_price_raw AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) END AS fixed_price
FROM quote_line
