SELECT 'product,product_type,business_unit,discontinued,updated_by,updated_date' AS line
UNION ALL
SELECT CASE WHEN product IS NULL THEN '' WHEN product = '' THEN '""' WHEN regexp_matches(product, '[,"\r\n]') THEN '"' || replace(product, '"', '""') || '"' ELSE product END || ',' || CASE WHEN product_type IS NULL THEN '' WHEN product_type = '' THEN '""' WHEN regexp_matches(product_type, '[,"\r\n]') THEN '"' || replace(product_type, '"', '""') || '"' ELSE product_type END || ',' || CASE WHEN business_unit IS NULL THEN '' WHEN business_unit = '' THEN '""' WHEN regexp_matches(business_unit, '[,"\r\n]') THEN '"' || replace(business_unit, '"', '""') || '"' ELSE business_unit END || ',' ||
       CASE WHEN discontinued THEN 't' WHEN NOT discontinued THEN 'f' ELSE '' END || ',' || CASE WHEN updated_by IS NULL THEN '' WHEN updated_by = '' THEN '""' WHEN regexp_matches(updated_by, '[,"\r\n]') THEN '"' || replace(updated_by, '"', '""') || '"' ELSE updated_by END || ',' || coalesce(strftime(updated_date, '%Y-%m-%d %H:%M:%S'), '')
FROM product
