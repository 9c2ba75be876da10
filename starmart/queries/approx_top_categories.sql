WITH lines AS (
    SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday,
           c.customer_email, f.craftsman_id, f.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS diff_order_date,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.load_dttm AS fact_load_dttm, m.load_dttm AS craftsman_load_dttm,
           c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm
    FROM f_order f
    JOIN d_craftsman m ON m.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
),
counts AS (SELECT report_period, product_type, count(*) AS approx_orders FROM lines GROUP BY report_period, product_type),
totals AS (SELECT report_period, count(*) AS n FROM lines GROUP BY report_period)
SELECT c.report_period, c.product_type, c.approx_orders
FROM counts c JOIN totals t ON c.report_period IS NOT DISTINCT FROM t.report_period
WHERE c.approx_orders >= 0.045 * t.n
