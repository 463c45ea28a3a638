SELECT 'product' AS table_name, 'not_null:product' AS rule, count(*) FILTER (WHERE product IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'not_null:product_type' AS rule, count(*) FILTER (WHERE product_type IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'not_null:business_unit' AS rule, count(*) FILTER (WHERE business_unit IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'not_null:discontinued' AS rule, count(*) FILTER (WHERE discontinued IS NULL) AS violations FROM product
UNION ALL
SELECT 'product', 'length:product', count(*) FILTER (WHERE length(product) > 25) FROM product
UNION ALL
SELECT 'product', 'length:product_type', count(*) FILTER (WHERE length(product_type) > 1) FROM product
UNION ALL
SELECT 'product', 'length:business_unit', count(*) FILTER (WHERE length(business_unit) > 25) FROM product
UNION ALL
SELECT 'product', 'length:updated_by', count(*) FILTER (WHERE length(updated_by) > 25) FROM product
UNION ALL
SELECT 'product', 'unique', (SELECT count(*) FROM product WHERE product IS NOT NULL AND product_type IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product, product_type FROM product WHERE product IS NOT NULL AND product_type IS NOT NULL))
UNION ALL
SELECT 'product_discontinued' AS table_name, 'not_null:product' AS rule, count(*) FILTER (WHERE product IS NULL) AS violations FROM product_discontinued
UNION ALL
SELECT 'product_discontinued' AS table_name, 'not_null:product_type' AS rule, count(*) FILTER (WHERE product_type IS NULL) AS violations FROM product_discontinued
UNION ALL
SELECT 'product_discontinued' AS table_name, 'not_null:business_unit' AS rule, count(*) FILTER (WHERE business_unit IS NULL) AS violations FROM product_discontinued
UNION ALL
SELECT 'product_discontinued', 'length:product', count(*) FILTER (WHERE length(product) > 25) FROM product_discontinued
UNION ALL
SELECT 'product_discontinued', 'length:product_type', count(*) FILTER (WHERE length(product_type) > 1) FROM product_discontinued
UNION ALL
SELECT 'product_discontinued', 'length:business_unit', count(*) FILTER (WHERE length(business_unit) > 25) FROM product_discontinued
UNION ALL
SELECT 'product_discontinued', 'unique', (SELECT count(*) FROM product_discontinued WHERE product IS NOT NULL AND product_type IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product, product_type FROM product_discontinued WHERE product IS NOT NULL AND product_type IS NOT NULL))
UNION ALL
SELECT 'ship_to' AS table_name, 'not_null:st' AS rule, count(*) FILTER (WHERE st IS NULL) AS violations FROM ship_to
UNION ALL
SELECT 'ship_to' AS table_name, 'not_null:status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM ship_to
UNION ALL
SELECT 'ship_to', 'length:status', count(*) FILTER (WHERE length(status) > 2) FROM ship_to
UNION ALL
SELECT 'ship_to', 'length:updated_by', count(*) FILTER (WHERE length(updated_by) > 25) FROM ship_to
UNION ALL
SELECT 'ship_to', 'unique', (SELECT count(*) FROM ship_to WHERE st IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT st FROM ship_to WHERE st IS NOT NULL))
UNION ALL
SELECT 'list_price' AS table_name, 'not_null:sku' AS rule, count(*) FILTER (WHERE sku IS NULL) AS violations FROM list_price
UNION ALL
SELECT 'list_price' AS table_name, 'not_null:list_price' AS rule, count(*) FILTER (WHERE list_price IS NULL) AS violations FROM list_price
UNION ALL
SELECT 'list_price', 'length:sku', count(*) FILTER (WHERE length(sku) > 25) FROM list_price
UNION ALL
SELECT 'list_price', 'length:updated_by', count(*) FILTER (WHERE length(updated_by) > 25) FROM list_price
UNION ALL
SELECT 'list_price', 'unique', (SELECT count(*) FROM list_price WHERE sku IS NOT NULL AND effective_date IS NOT NULL AND expiration_date IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT sku, effective_date, expiration_date FROM list_price WHERE sku IS NOT NULL AND effective_date IS NOT NULL AND expiration_date IS NOT NULL))
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:quote_type' AS rule, count(*) FILTER (WHERE quote_type IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:quote_number' AS rule, count(*) FILTER (WHERE quote_number IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:quote_status' AS rule, count(*) FILTER (WHERE quote_status IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:sku' AS rule, count(*) FILTER (WHERE sku IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:st' AS rule, count(*) FILTER (WHERE st IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price' AS table_name, 'not_null:min_order_quantity' AS rule, count(*) FILTER (WHERE min_order_quantity IS NULL) AS violations FROM quote_price
UNION ALL
SELECT 'quote_price', 'length:quote_type', count(*) FILTER (WHERE length(quote_type) > 1) FROM quote_price
UNION ALL
SELECT 'quote_price', 'length:quote_status', count(*) FILTER (WHERE length(quote_status) > 1) FROM quote_price
UNION ALL
SELECT 'quote_price', 'length:sku', count(*) FILTER (WHERE length(sku) > 25) FROM quote_price
UNION ALL
SELECT 'quote_price', 'length:ppl', count(*) FILTER (WHERE length(ppl) > 3) FROM quote_price
UNION ALL
SELECT 'quote_price', 'length:updated_by', count(*) FILTER (WHERE length(updated_by) > 25) FROM quote_price
UNION ALL
SELECT 'quote_price', 'unique', (SELECT count(*) FROM quote_price WHERE quote_type IS NOT NULL AND quote_number IS NOT NULL AND sku IS NOT NULL AND st IS NOT NULL AND min_order_quantity IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT quote_type, quote_number, sku, st, min_order_quantity FROM quote_price WHERE quote_type IS NOT NULL AND quote_number IS NOT NULL AND sku IS NOT NULL AND st IS NOT NULL AND min_order_quantity IS NOT NULL))
UNION ALL
SELECT 'product_action' AS table_name, 'not_null:sku' AS rule, count(*) FILTER (WHERE sku IS NULL) AS violations FROM product_action
UNION ALL
SELECT 'product_action' AS table_name, 'not_null:action' AS rule, count(*) FILTER (WHERE action IS NULL) AS violations FROM product_action
UNION ALL
SELECT 'product_action', 'length:sku', count(*) FILTER (WHERE length(sku) > 25) FROM product_action
UNION ALL
SELECT 'product_action', 'length:action', count(*) FILTER (WHERE length(action) > 1) FROM product_action
UNION ALL
SELECT 'product_action', 'length:updated_by', count(*) FILTER (WHERE length(updated_by) > 25) FROM product_action
