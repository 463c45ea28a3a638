SELECT CASE WHEN updated_date < TIMESTAMP '2022-03-15 20:00:00' THEN 'product_action_backup' ELSE 'product_action' END
       AS table_name, sku, action, updated_by, updated_date
FROM product_action
