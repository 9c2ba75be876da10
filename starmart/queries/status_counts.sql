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
)
SELECT customer_id, report_period, count(*) AS count_order,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
FROM lines GROUP BY customer_id, report_period
