WITH feed AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM src1_market_wide
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, c.product_id, c.product_name, c.product_description, c.product_type, c.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM src2_orders_customers o
    JOIN src2_masters_products c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM src3_orders o
    JOIN src3_craftsmen m ON o.craftsman_id = m.craftsman_id
    JOIN src3_customers c ON o.customer_id = c.customer_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM ext_products_orders o
    JOIN ext_customers c ON o.customer_id = c.customer_id
),
clean AS (SELECT * FROM feed WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL),
craftsman_src AS (
    SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM clean
),
craftsman_best AS (
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM (
        SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn
        FROM craftsman_src WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    ) WHERE rn = 1
),
craftsman_ins AS (
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craftsman_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsman t WHERE t.craftsman_name = b.craftsman_name AND t.craftsman_email = b.craftsman_email)
    UNION ALL
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craftsman_src WHERE craftsman_name IS NULL OR craftsman_email IS NULL
),
craftsman_next AS (
    SELECT t.craftsman_id, t.craftsman_name, CASE WHEN b.craftsman_name IS NOT NULL THEN b.craftsman_address ELSE t.craftsman_address END AS craftsman_address, CASE WHEN b.craftsman_name IS NOT NULL THEN b.craftsman_birthday ELSE t.craftsman_birthday END AS craftsman_birthday, t.craftsman_email, CASE WHEN b.craftsman_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_craftsman t LEFT JOIN craftsman_best b ON t.craftsman_name = b.craftsman_name AND t.craftsman_email = b.craftsman_email
    UNION ALL
    SELECT (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman) + row_number() OVER (ORDER BY craftsman_name ASC NULLS FIRST, craftsman_address ASC NULLS FIRST, craftsman_birthday ASC NULLS FIRST, craftsman_email ASC NULLS FIRST) AS craftsman_id,
           craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM craftsman_ins
),
product_src AS (
    SELECT DISTINCT product_name, product_description, product_type, product_price FROM clean
),
product_best AS (
    SELECT product_name, product_description, product_type, product_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY product_type DESC NULLS LAST) AS rn
        FROM product_src WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
    ) WHERE rn = 1
),
product_ins AS (
    SELECT product_name, product_description, product_type, product_price FROM product_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_product t WHERE t.product_name = b.product_name AND t.product_description = b.product_description AND t.product_price = b.product_price)
    UNION ALL
    SELECT product_name, product_description, product_type, product_price FROM product_src WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL
),
product_next AS (
    SELECT t.product_id, t.product_name, t.product_description, CASE WHEN b.product_name IS NOT NULL THEN b.product_type ELSE t.product_type END AS product_type, t.product_price, CASE WHEN b.product_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_product t LEFT JOIN product_best b ON t.product_name = b.product_name AND t.product_description = b.product_description AND t.product_price = b.product_price
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM d_product) + row_number() OVER (ORDER BY product_name ASC NULLS FIRST, product_description ASC NULLS FIRST, product_type ASC NULLS FIRST, product_price ASC NULLS FIRST) AS product_id,
           product_name, product_description, product_type, product_price, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM product_ins
),
customer_src AS (
    SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email FROM clean
),
customer_best AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
        FROM customer_src WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    ) WHERE rn = 1
),
customer_ins AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM customer_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_customer t WHERE t.customer_name = b.customer_name AND t.customer_email = b.customer_email)
    UNION ALL
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM customer_src WHERE customer_name IS NULL OR customer_email IS NULL
),
customer_next AS (
    SELECT t.customer_id, t.customer_name, CASE WHEN b.customer_name IS NOT NULL THEN b.customer_address ELSE t.customer_address END AS customer_address, CASE WHEN b.customer_name IS NOT NULL THEN b.customer_birthday ELSE t.customer_birthday END AS customer_birthday, t.customer_email, CASE WHEN b.customer_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_customer t LEFT JOIN customer_best b ON t.customer_name = b.customer_name AND t.customer_email = b.customer_email
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY customer_name ASC NULLS FIRST, customer_address ASC NULLS FIRST, customer_birthday ASC NULLS FIRST, customer_email ASC NULLS FIRST) AS customer_id,
           customer_name, customer_address, customer_birthday, customer_email, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM customer_ins
),
staged AS (
    SELECT p.product_id, m.craftsman_id, c.customer_id, s.order_created_date, s.order_completion_date, s.order_status
    FROM clean s
    JOIN craftsman_next m ON m.craftsman_name = s.craftsman_name AND m.craftsman_email = s.craftsman_email
    JOIN customer_next c ON c.customer_name = s.customer_name AND c.customer_email = s.customer_email
    JOIN product_next p ON p.product_name = s.product_name AND p.product_description = s.product_description
                       AND p.product_price = s.product_price
),
fact_src AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM staged
),
fact_best AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM fact_src WHERE product_id IS NOT NULL AND craftsman_id IS NOT NULL AND customer_id IS NOT NULL AND order_created_date IS NOT NULL
    ) WHERE rn = 1
),
fact_ins AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM fact_best b
    WHERE NOT EXISTS (SELECT 1 FROM f_order t WHERE t.product_id = b.product_id AND t.craftsman_id = b.craftsman_id AND t.customer_id = b.customer_id AND t.order_created_date = b.order_created_date)
    UNION ALL
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM fact_src WHERE product_id IS NULL OR craftsman_id IS NULL OR customer_id IS NULL OR order_created_date IS NULL
),
fact_next AS (
    SELECT t.order_id, t.product_id, t.craftsman_id, t.customer_id, t.order_created_date, CASE WHEN b.product_id IS NOT NULL THEN b.order_completion_date ELSE t.order_completion_date END AS order_completion_date, CASE WHEN b.product_id IS NOT NULL THEN b.order_status ELSE t.order_status END AS order_status, CASE WHEN b.product_id IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM f_order t LEFT JOIN fact_best b ON t.product_id = b.product_id AND t.craftsman_id = b.craftsman_id AND t.customer_id = b.customer_id AND t.order_created_date = b.order_created_date
    UNION ALL
    SELECT (SELECT coalesce(max(order_id), 0) FROM f_order) + row_number() OVER (ORDER BY product_id ASC NULLS FIRST, craftsman_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_created_date ASC NULLS FIRST, order_completion_date ASC NULLS FIRST, order_status ASC NULLS FIRST) AS order_id,
           product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM fact_ins
),
lines AS (
    SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday,
           c.customer_email, f.craftsman_id, f.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS diff_order_date,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.load_dttm AS fact_load_dttm, m.load_dttm AS craftsman_load_dttm,
           c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm
    FROM fact_next f
    JOIN craftsman_next m ON m.craftsman_id = f.craftsman_id
    JOIN customer_next c ON c.customer_id = f.customer_id
    JOIN product_next p ON p.product_id = f.product_id
),
metrics AS (
    SELECT customer_id, report_period,
           CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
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
    GROUP BY customer_id, report_period
),
top_cat AS (
    SELECT customer_id, product_type AS top_product_category FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_type ASC NULLS LAST) AS rn
        FROM (SELECT customer_id, product_type, count(*) AS n FROM lines GROUP BY customer_id, product_type)
    ) WHERE rn = 1
),
top_craft AS (
    SELECT customer_id, craftsman_id AS top_craftsman_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id ASC) AS rn
        FROM (SELECT customer_id, craftsman_id, count(*) AS n FROM lines GROUP BY customer_id, craftsman_id)
    ) WHERE rn = 1
),
report AS (
SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       m.customer_money, m.platform_money, m.count_order, m.avg_price_order, m.median_time_order_completed,
       t.top_product_category, k.top_craftsman_id, m.count_order_created, m.count_order_in_progress,
       m.count_order_delivery, m.count_order_done, m.count_order_not_done, m.report_period
FROM metrics m
JOIN top_cat t ON t.customer_id IS NOT DISTINCT FROM m.customer_id
JOIN top_craft k ON k.customer_id IS NOT DISTINCT FROM m.customer_id
JOIN customer_next c ON c.customer_id = m.customer_id
)
SELECT row_number() OVER (ORDER BY customer_id ASC, report_period ASC NULLS FIRST) AS id, *
FROM report WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_address IS NOT NULL AND customer_birthday IS NOT NULL AND customer_email IS NOT NULL AND customer_money IS NOT NULL AND platform_money IS NOT NULL AND count_order IS NOT NULL AND avg_price_order IS NOT NULL AND median_time_order_completed IS NOT NULL AND top_product_category IS NOT NULL AND top_craftsman_id IS NOT NULL AND count_order_created IS NOT NULL AND count_order_in_progress IS NOT NULL AND count_order_delivery IS NOT NULL AND count_order_done IS NOT NULL AND count_order_not_done IS NOT NULL AND report_period IS NOT NULL
