SELECT 'src1_market_wide' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src1_market_wide) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'src2_masters_products' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src2_masters_products) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'src2_orders_customers' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src2_orders_customers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'src3_orders' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_orders) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'src3_craftsmen' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_craftsmen) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'src3_customers' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_customers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'ext_products_orders' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM ext_products_orders) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'ext_customers' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM ext_customers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
