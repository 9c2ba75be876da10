SELECT 'd_craftsman' AS table_name, 6 AS column_count, (SELECT count(*) FROM d_craftsman) AS row_count
UNION ALL SELECT 'd_product', 6, (SELECT count(*) FROM d_product)
UNION ALL SELECT 'd_customer', 6, (SELECT count(*) FROM d_customer)
UNION ALL SELECT 'f_order', 8, (SELECT count(*) FROM f_order)
UNION ALL SELECT 'customer_report_datamart', 19, 0
UNION ALL SELECT 'load_dates_customer_report_datamart', 2, 0
