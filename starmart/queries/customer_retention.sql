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
dated AS (SELECT customer_id, report_period, product_price FROM lines WHERE report_period IS NOT NULL),
first AS (SELECT customer_id, min(report_period) AS cohort_period FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_period, count(*) AS cohort_size FROM first GROUP BY cohort_period)
SELECT f.cohort_period,
       CAST(date_diff('month', CAST(f.cohort_period || '-01' AS DATE), CAST(d.report_period || '-01' AS DATE)) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT d.customer_id) AS customers,
       count(DISTINCT d.customer_id) / any_value(s.cohort_size) AS retained_share, count(*) AS count_order,
       CAST(sum(d.product_price) AS DECIMAL(15,2)) AS customer_money
FROM dated d JOIN first f USING (customer_id) JOIN sizes s USING (cohort_period)
GROUP BY ALL
