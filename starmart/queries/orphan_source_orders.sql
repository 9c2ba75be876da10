SELECT 'src2' AS system, 'catalogue' AS reason, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_orders
FROM src2_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM src2_masters_products l WHERE l.product_id = o.product_id AND l.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'src3' AS system, 'craftsman' AS reason, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_orders
FROM src3_orders o
WHERE NOT EXISTS (SELECT 1 FROM src3_craftsmen l WHERE l.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'src3' AS system, 'customer' AS reason, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_orders
FROM src3_orders o
WHERE NOT EXISTS (SELECT 1 FROM src3_customers l WHERE l.customer_id = o.customer_id)
UNION ALL
SELECT 'ext' AS system, 'customer' AS reason, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_orders
FROM ext_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers l WHERE l.customer_id = o.customer_id)
