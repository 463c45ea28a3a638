SELECT sku, action, updated_date,
  CAST((year(updated_date) - 1900) * 1000 + dayofyear(updated_date) AS INTEGER) AS updated_jd,
  CAST(hour(updated_date) * 10000 + minute(updated_date) * 100 + second(updated_date) AS INTEGER) AS updated_time
FROM product_action
