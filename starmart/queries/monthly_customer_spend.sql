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
SELECT customer_id, report_period,
           CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
           CAST(sum(product_price) * 0.1 AS DECIMAL(15,2)) AS platform_money,
           count(*) AS count_order,
           CASE WHEN count(product_price) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(product_price * 100 AS BIGINT))) * ((2 * abs(sum(CAST(product_price * 100 AS BIGINT))) + count(product_price)) // (2 * count(product_price))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_price_order
FROM lines GROUP BY customer_id, report_period
