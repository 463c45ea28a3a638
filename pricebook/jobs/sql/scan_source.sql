SELECT nullif(trim(quote_type), '') AS quote_type, quote_number, nullif(trim(sku), '') AS sku, nullif(trim(ppl), '') AS ppl,
       qty_raw, discount_raw, fixed_price_raw, effective_jd, expiration_jd, updated_jd, updated_time, nullif(trim(country), '') AS country
FROM quote_line
WHERE trim(sku) IN (SELECT product FROM product WHERE product_type = 'S' AND discontinued = false)
   OR trim(ppl) IN (SELECT product FROM product WHERE product_type = 'P' AND discontinued = false)
