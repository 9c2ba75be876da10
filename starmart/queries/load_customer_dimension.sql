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
customer_src AS (
    SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email FROM feed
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
)
SELECT * FROM customer_next
