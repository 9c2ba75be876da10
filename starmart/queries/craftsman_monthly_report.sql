WITH lines AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, p.product_price, p.product_type,
           f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS diff_order_date,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_craftsman m ON m.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
),
metrics AS (
    SELECT craftsman_id, report_period,
           CAST(sum(product_price) AS DECIMAL(15,2)) AS craftsman_money,
           CAST(sum(product_price) * 0.1 AS DECIMAL(15,2)) AS platform_money,
           count(*) AS count_order,
           CASE WHEN count(product_price) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(product_price * 100 AS BIGINT))) * ((2 * abs(sum(CAST(product_price * 100 AS BIGINT))) + count(product_price)) // (2 * count(product_price))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_price_order,
           CAST(coalesce(quantile_cont(diff_order_date, 0.5), 0) AS DECIMAL(10,1)) AS median_time_order_completed,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM lines
    GROUP BY craftsman_id, report_period
),
top_cat AS (
    SELECT craftsman_id, product_type AS top_product_category FROM (
        SELECT *, row_number() OVER (PARTITION BY craftsman_id ORDER BY n DESC, product_type ASC NULLS LAST) AS rn
        FROM (SELECT craftsman_id, product_type, count(*) AS n FROM lines GROUP BY craftsman_id, product_type)
    ) WHERE rn = 1
)
SELECT x.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
       x.craftsman_money, x.platform_money, x.count_order, x.avg_price_order, x.median_time_order_completed,
       t.top_product_category, x.count_order_created, x.count_order_in_progress,
       x.count_order_delivery, x.count_order_done, x.count_order_not_done, x.report_period
FROM metrics x
JOIN top_cat t ON t.craftsman_id = x.craftsman_id
JOIN d_craftsman m ON m.craftsman_id = x.craftsman_id
