SELECT 'active_skus' AS metric, count(*) FILTER (WHERE product_type = 'S' AND discontinued = false) AS value FROM product
UNION ALL SELECT 'active_lines', count(*) FILTER (WHERE product_type = 'P' AND discontinued = false) FROM product
UNION ALL SELECT 'active_ship_tos', count(*) FILTER (WHERE status = 'S') FROM ship_to
UNION ALL SELECT 'all_ship_tos', count(*) FROM ship_to
