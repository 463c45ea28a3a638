WITH
active_skus AS (SELECT DISTINCT product AS code FROM product WHERE product_type = 'S' AND discontinued = false)
SELECT trim(sku) AS sku, CAST(CAST(price_raw AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS list_price,
  CASE WHEN effective_jd > 0 AND effective_jd % 1000 > 0 THEN make_timestamp(1900 + effective_jd // 1000, 1, 1, 0, 0, 0) + to_days(CAST(effective_jd % 1000 - 1 AS INTEGER)) END AS effective_date, CASE WHEN expiration_jd > 0 AND expiration_jd % 1000 > 0 THEN make_timestamp(1900 + expiration_jd // 1000, 1, 1, 23, 59, 59) + to_days(CAST(expiration_jd % 1000 - 1 AS INTEGER)) END AS expiration_date,
  CASE WHEN updated_jd > 0 AND updated_jd % 1000 > 0 THEN make_timestamp(1900 + updated_jd // 1000, 1, 1, 0, 0, 0) + to_days(CAST(updated_jd % 1000 - 1 AS INTEGER)) END AS e1_updated_date
FROM base_price WHERE price_group = 20316 AND updated_jd <= 122166 AND expiration_jd >= 122166
  AND trim(sku) IN (SELECT code FROM active_skus)
